WITH sources AS (
    SELECT 'customer_to_user' AS relationship, customer_id AS key,
        EXISTS (SELECT 1 FROM user_activity_events WHERE user_id = customer_id) AS is_held
    FROM order_events
    UNION ALL
    SELECT 'order_to_inventory', order_id,
        EXISTS (SELECT 1 FROM inventory_events WHERE inventory_id = order_id)
    FROM order_events
    UNION ALL
    SELECT 'product_to_order_item', m.product_id, EXISTS (
        SELECT 1 FROM (SELECT unnest(items) AS item FROM order_events) WHERE item.product_id = m.product_id)
    FROM inventory_events AS m
)
SELECT relationship, count(is_held) AS source_rows, count(is_held) - count(key) AS null_rows,
    count(DISTINCT key) AS source_keys, count(DISTINCT key) FILTER (NOT is_held) AS orphan_keys,
    count(key) FILTER (NOT is_held) AS orphan_rows
FROM (SELECT unnest(['customer_to_user', 'order_to_inventory', 'product_to_order_item']) AS relationship)
LEFT JOIN sources USING (relationship)
GROUP BY relationship
