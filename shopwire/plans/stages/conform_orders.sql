-- uses: judged_messages
SELECT message_id, sent['order_id'] AS order_id, sent['customer_id'] AS customer_id,
    event_time AS order_date, sent['status'] AS status, line_no::INT AS line_no, item.*,
    sent['shipping_address.street'] AS street, sent['shipping_address.city'] AS city,
    sent['shipping_address.country'] AS country, sent['total_amount']::DOUBLE AS total_amount
FROM judged_messages LEFT JOIN unnest(items) WITH ORDINALITY AS line (item, line_no) ON true
WHERE event_type = 'order'
