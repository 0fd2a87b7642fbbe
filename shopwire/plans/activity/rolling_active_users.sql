-- uses: report_days
WITH active AS (
    SELECT DISTINCT user_id, timestamp::DATE AS active_on,
        min(active_on) OVER (PARTITION BY user_id) AS first_day
    FROM user_activity_events WHERE user_id IS NOT NULL
)
SELECT day, count(DISTINCT user_id) FILTER (first_day = day) AS new_users,
    count(DISTINCT user_id) FILTER (active_on = day) AS users_1d,
    count(DISTINCT user_id) FILTER (active_on > day - 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d
FROM report_days LEFT JOIN active ON active_on BETWEEN day - 27 AND day
GROUP BY day
