SELECT metadata.session_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS events,
    count(*) FILTER (activity_type = 'view_product') AS product_views, count(DISTINCT user_id) AS users,
    any_value(activity_type ORDER BY timestamp, activity_type) AS first_activity,
    any_value(activity_type ORDER BY timestamp DESC, activity_type DESC) AS last_activity
FROM user_activity_events
WHERE metadata.session_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY ALL
