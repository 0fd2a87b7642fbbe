-- uses: current_order_rows, updated_order_rows, accepted_orders
WITH touched AS (
    SELECT DISTINCT order_date::DATE AS day, true AS is_touched
    FROM (
        SELECT order_id, order_date FROM current_order_rows
        UNION ALL
        SELECT order_id, order_date FROM updated_order_rows)
    WHERE order_id IN (SELECT order_id FROM accepted_orders WHERE source = 'message')
)
SELECT order_date::DATE AS order_day, status, count(*) AS orders,
    coalesce(sum(total_amount), 0) AS revenue, is_touched IS NOT NULL AS refreshed
FROM updated_order_rows LEFT JOIN touched ON day IS NOT DISTINCT FROM order_date::DATE
GROUP BY ALL
