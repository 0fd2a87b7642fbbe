-- The different products of each order.
-- uses: current_order_lines
SELECT DISTINCT order_id, product_id FROM current_order_lines WHERE product_id IS NOT NULL
