-- uses: current_order_lines
SELECT product_id, coalesce(sum(shipped), 0)::BIGINT AS units_shipped,
    coalesce(sum(booked), 0)::BIGINT AS units_booked, units_shipped - units_booked AS difference
FROM (
    SELECT product_id, quantity AS shipped, 0 AS booked FROM current_order_lines
    WHERE order_id IN (SELECT order_id FROM order_events WHERE status IN ('shipped', 'delivered'))
    UNION ALL
    SELECT product_id, 0, -quantity_change FROM inventory_events WHERE reason = 'sale')
WHERE product_id IS NOT NULL GROUP BY product_id
