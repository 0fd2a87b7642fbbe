-- uses: stored_events
WITH kept AS (
    SELECT 'order_events' AS table_name, min(ingestion_time) AS ingestion_time FROM order_events
    GROUP BY event_type, order_id, customer_id, order_date, status, items, shipping_address, total_amount
    UNION ALL
    SELECT 'inventory_events', min(ingestion_time) FROM inventory_events
    GROUP BY event_type, inventory_id, product_id, warehouse_id, quantity_change, reason, timestamp
    UNION ALL
    SELECT 'user_activity_events', min(ingestion_time) FROM user_activity_events
    GROUP BY event_type, user_id, activity_type, ip_address, user_agent, timestamp, metadata
)
SELECT table_name, ingestion_time::DATE AS ingestion_date, count(*) FILTER (NOT is_kept) AS rows_before,
    count(*) FILTER (is_kept) AS rows_kept, rows_before - rows_kept AS rows_removed
FROM (
    SELECT table_name, ingestion_time, false AS is_kept FROM stored_events
    UNION ALL
    SELECT *, true FROM kept)
GROUP BY 1, 2
