SELECT order_id, customer_id, order_date, status, coalesce(len(items), 0)::INT AS item_count,
    shipping_address.country, total_amount, ingestion_time
FROM order_events
WHERE order_date >= '2025-02-01' AND order_date < '2025-02-15' AND status = 'shipped'
