-- uses: accepted_orders
SELECT event_type, order_id, customer_id, order_date, status, line_no::INT AS line_no, item.*,
    shipping_address.*, total_amount, ingestion_time, order_date::DATE AS event_date
FROM accepted_orders LEFT JOIN unnest(items) WITH ORDINALITY AS line (item, line_no) ON true
WHERE source = 'message'
