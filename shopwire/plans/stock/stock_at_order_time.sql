-- uses: current_order_lines
SELECT *, stock_then >= quantity AS in_stock
FROM (
    SELECT order_id, line_no, product_id, quantity, order_date,
        CASE WHEN product_id IS NOT NULL AND order_date IS NOT NULL THEN (
            SELECT coalesce(sum(quantity_change), 0)::BIGINT FROM inventory_events AS m
            WHERE m.product_id = line.product_id AND m.timestamp <= line.order_date
        ) END AS stock_then
    FROM current_order_lines AS line)
