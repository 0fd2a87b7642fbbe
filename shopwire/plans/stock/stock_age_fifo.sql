WITH movements AS (SELECT * FROM inventory_events WHERE timestamp < '2025-03-01'),
receipts AS (
    SELECT product_id, warehouse_id, timestamp::DATE AS received_date,
        sum(quantity_change)::BIGINT AS units_received
    FROM movements WHERE quantity_change > 0 GROUP BY ALL
)
SELECT product_id, warehouse_id, received_date, units_received,
    least(units_received, sum(quantity_change))::BIGINT AS units_left,
    (DATE '2025-03-01' - received_date)::INT AS age_days
FROM receipts JOIN movements USING (product_id, warehouse_id)
WHERE quantity_change < 0 OR timestamp::DATE <= received_date
GROUP BY product_id, warehouse_id, received_date, units_received
HAVING units_left > 0
