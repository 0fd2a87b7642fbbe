-- uses: current_order_rows, current_order_lines
WITH totals AS (
    SELECT order_id, sum(quantity * price) AS items_total FROM current_order_lines
    GROUP BY order_id HAVING count(quantity * price) = count(*)
)
SELECT order_id,
    CASE
        WHEN item_count = 0 THEN 'no_items'
        WHEN items_total IS NULL OR total_amount IS NULL THEN 'incomplete'
        WHEN abs(items_total - total_amount) > 0.005 THEN 'mismatch'
    END AS finding,
    total_amount, items_total
FROM current_order_rows LEFT JOIN totals USING (order_id)
WHERE finding IS NOT NULL
