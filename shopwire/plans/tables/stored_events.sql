-- What the rows of all three event tables have in common.
SELECT 'order_events' AS table_name, order_date AS event_time, ingestion_time,
    [status, customer_id] AS cluster_key
FROM order_events
UNION ALL
SELECT 'inventory_events', timestamp, ingestion_time, [product_id, warehouse_id] FROM inventory_events
UNION ALL
SELECT 'user_activity_events', timestamp, ingestion_time, [user_id, activity_type]
FROM user_activity_events
