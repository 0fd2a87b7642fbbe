SELECT event_type, order_id, customer_id, order_date, status, line_no::INT AS line_no, item.*,
    shipping_address.*, total_amount, ingestion_time
FROM order_events LEFT JOIN unnest(items) WITH ORDINALITY AS line (item, line_no) ON true
WHERE ingestion_time <= '2025-02-26'
