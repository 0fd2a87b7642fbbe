SELECT order_id, customer_id, status, ingestion_time,
    (SELECT count(*) FROM user_activity_events WHERE user_id = customer_id) AS activity_count,
    (SELECT max(timestamp) FROM user_activity_events WHERE user_id = customer_id) AS last_activity_time
FROM order_events
