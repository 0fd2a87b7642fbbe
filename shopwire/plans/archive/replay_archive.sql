-- uses: judged_payloads
SELECT event_type, ingestion_time, event_time,
    coalesce(sent['order_id'], sent['inventory_id'], sent['user_id']) AS entity_id,
    coalesce(sent['status'], sent['reason'], sent['activity_type']) AS label,
    CASE WHEN event_type = 'order' THEN len(items)::INT END AS item_count,
    sent['total_amount']::DOUBLE AS total_amount, sent['quantity_change']::BIGINT AS quantity_change,
    sent['metadata.session_id'] AS session_id
FROM judged_payloads WHERE source = 'file' AND reason IS NULL
