SELECT product_id, warehouse_id, coalesce(sum(quantity_change), 0)::BIGINT AS stock,
    sum(if(reason = 'sale' AND quantity_change < 0 AND timestamp >= '2025-02-01', -quantity_change, 0))::BIGINT
        AS units_sold,
    if(stock <= 0, 0, 28 * stock::DOUBLE / nullif(units_sold, 0)) AS days_of_cover
FROM inventory_events
WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL AND timestamp < '2025-03-01'
GROUP BY product_id, warehouse_id
