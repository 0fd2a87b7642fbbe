-- The items of each order's last row.
-- uses: current_order_rows
SELECT order_id, order_date, status, country, line_no::INT AS line_no, item.*
FROM current_order_rows JOIN unnest(items) WITH ORDINALITY AS line (item, line_no) ON true
