-- uses: updated_order_rows
SELECT order_id, customer_id, order_date, status, item_count, country, total_amount, ingestion_time
FROM updated_order_rows
