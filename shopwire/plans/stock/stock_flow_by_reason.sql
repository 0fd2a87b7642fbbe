SELECT warehouse_id, week_start,
    (sum(sum(units)) OVER so_far - sum(units))::BIGINT AS opening_stock,
    sum(if(reason = 'restock', units, 0))::BIGINT AS restocked,
    sum(if(reason = 'sale', units, 0))::BIGINT AS sold,
    sum(if(reason = 'return', units, 0))::BIGINT AS returned,
    sum(if(reason = 'damage', units, 0))::BIGINT AS damaged,
    sum(if(reason IN ('restock', 'sale', 'return', 'damage'), 0, units))::BIGINT AS other_change,
    (sum(sum(units)) OVER so_far)::BIGINT AS closing_stock
FROM (
    SELECT *, date_trunc('week', timestamp)::DATE AS week_start, coalesce(quantity_change, 0) AS units
    FROM inventory_events WHERE timestamp IS NOT NULL)
GROUP BY warehouse_id, week_start
WINDOW so_far AS (PARTITION BY warehouse_id ORDER BY week_start)
