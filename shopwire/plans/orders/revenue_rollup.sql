-- uses: current_order_rows
SELECT (3 - grouping(order_day) - grouping(country) - grouping(status))::INT AS level,
    order_day, country, status, count(*) AS orders, count(DISTINCT customer_id) AS customers,
    coalesce(sum(total_amount), 0) AS revenue
FROM (SELECT *, order_date::DATE AS order_day FROM current_order_rows)
GROUP BY ROLLUP (order_day, country, status)
