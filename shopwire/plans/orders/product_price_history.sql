-- uses: current_order_lines
SELECT *, lag(avg_price) OVER (PARTITION BY product_id ORDER BY order_day) AS previous_avg_price
FROM (
    SELECT product_id, order_date::DATE AS order_day, sum(quantity)::BIGINT AS units,
        min(price) AS min_price, max(price) AS max_price, sum(quantity * price) / sum(quantity) AS avg_price
    FROM current_order_lines
    WHERE order_date IS NOT NULL AND product_id IS NOT NULL AND price IS NOT NULL AND quantity > 0
    GROUP BY ALL)
