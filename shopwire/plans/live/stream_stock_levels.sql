-- uses: accepted_movements
SELECT product_id, warehouse_id, coalesce(sum(quantity_change), 0)::BIGINT AS stock,
    count(message_id) AS streamed_movements
FROM (
    FROM inventory_events
    UNION ALL BY NAME
    SELECT DISTINCT * FROM accepted_movements WHERE source = 'message')
GROUP BY ALL
