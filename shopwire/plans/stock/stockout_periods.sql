WITH levels AS (
    SELECT DISTINCT product_id, warehouse_id, timestamp,
        sum(coalesce(quantity_change, 0)) OVER (PARTITION BY product_id, warehouse_id ORDER BY timestamp)
            AS level
    FROM inventory_events
    WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL AND timestamp IS NOT NULL
), recoveries AS (
    SELECT *, min(timestamp) FILTER (level > 0)
        OVER (PARTITION BY product_id, warehouse_id ORDER BY timestamp DESC) AS out_until
    FROM levels
)
SELECT product_id, warehouse_id, min(timestamp) AS out_from, out_until, min(level)::BIGINT AS lowest_level
FROM recoveries WHERE level <= 0 GROUP BY ALL
