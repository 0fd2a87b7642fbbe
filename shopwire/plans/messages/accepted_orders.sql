-- The accepted order payloads of every source, as rows of the order table.
-- uses: judged_payloads
SELECT source, message_id, event_type, sent['order_id'] AS order_id, sent['customer_id'] AS customer_id,
    event_time AS order_date, sent['status'] AS status, items,
    CASE WHEN sent['shipping_address'] IS NOT NULL THEN {
        street: sent['shipping_address.street'], city: sent['shipping_address.city'],
        country: sent['shipping_address.country']
    } END AS shipping_address,
    sent['total_amount']::DOUBLE AS total_amount, ingestion_time
FROM judged_payloads WHERE reason IS NULL AND event_type = 'order'
