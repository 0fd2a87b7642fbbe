-- uses: accepted_orders, accepted_movements, accepted_activity
WITH orders AS (
    SELECT 'table' AS source, * REPLACE (coalesce(items, []) AS items) FROM order_events
    UNION ALL BY NAME FROM accepted_orders
), movements AS (
    SELECT 'table' AS source, * FROM inventory_events UNION ALL BY NAME FROM accepted_movements
), activity AS (
    SELECT 'table' AS source, * FROM user_activity_events UNION ALL BY NAME FROM accepted_activity
), everything (table_name, source, event_time, content, possible) AS (
    SELECT 'order_events', source, order_date,
        to_json((order_id, customer_id, status, items, shipping_address, total_amount,
            ingestion_time)),
        event_type = 'order' AND isfinite(coalesce(total_amount, 0)) AND 0 = len(
            list_filter(items, lambda item: item IS NULL OR NOT isfinite(item.price)))
    FROM orders
    UNION ALL
    SELECT 'inventory_events', source, timestamp,
        to_json((inventory_id, product_id, warehouse_id, quantity_change, reason, ingestion_time)),
        event_type = 'inventory'
    FROM movements
    UNION ALL
    SELECT 'user_activity_events', source, timestamp,
        to_json((user_id, activity_type, ip_address, user_agent, metadata, ingestion_time)),
        event_type = 'user_activity'
    FROM activity
), copies AS (
    SELECT table_name, event_time, count(*) FILTER (source = 'table') AS stored,
        count(*) FILTER (source = 'table' AND possible AND event_time < '2025-02-22') AS expiring,
        least(expiring, count(*) FILTER (source = 'file')) AS paired
    FROM everything GROUP BY table_name, event_time, content
)
SELECT table_name, event_time::DATE AS event_date, sum(stored)::BIGINT AS rows_before,
    sum(paired)::BIGINT AS already_archived, sum(expiring - paired)::BIGINT AS newly_archived,
    sum(stored - expiring)::BIGINT AS rows_after
FROM copies WHERE stored > 0 GROUP BY ALL
