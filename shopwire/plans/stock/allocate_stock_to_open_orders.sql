-- uses: current_order_lines
WITH queue AS (
    SELECT *,
        sum(quantity) OVER (PARTITION BY product_id ORDER BY order_date NULLS LAST, order_id, line_no)
            AS demand,
        (SELECT greatest(sum(quantity_change), 0) FROM inventory_events AS m
            WHERE m.product_id = line.product_id) AS stock
    FROM current_order_lines AS line
    WHERE status IN ('pending', 'processing') AND product_id IS NOT NULL AND quantity > 0
)
SELECT order_id, line_no, product_id, quantity,
    (least(demand, stock) - least(demand - quantity, stock))::BIGINT AS allocated,
    quantity - allocated AS backordered
FROM queue
