SELECT timestamp::DATE AS event_date, activity_type, count(*) AS events,
    count(DISTINCT user_id) AS users, count(DISTINCT metadata.session_id) AS sessions
FROM user_activity_events GROUP BY ALL
