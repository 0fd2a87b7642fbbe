SELECT *,
    (sum(net_change) OVER (PARTITION BY product_id, warehouse_id ORDER BY event_date))::BIGINT
        AS closing_stock
FROM (
    SELECT product_id, warehouse_id, timestamp::DATE AS event_date,
        coalesce(sum(quantity_change), 0)::BIGINT AS net_change
    FROM inventory_events WHERE timestamp IS NOT NULL GROUP BY ALL)
