-- uses: current_order_lines
SELECT country,
    (row_number() OVER (PARTITION BY country ORDER BY sum(quantity) DESC, product_id))::INT AS sales_rank,
    product_id, sum(quantity)::BIGINT AS units, count(DISTINCT order_id) AS orders,
    sum(quantity * coalesce(price, 0)) AS revenue
FROM current_order_lines
WHERE status IS DISTINCT FROM 'cancelled' AND product_id IS NOT NULL AND quantity > 0
GROUP BY country, product_id
QUALIFY sales_rank <= 10
