-- The last row of each order.
-- uses: sequenced_order_rows
SELECT * FROM sequenced_order_rows QUALIFY step = max(step) OVER (PARTITION BY order_id)
