-- The accepted inventory payloads of every source, as rows of the inventory table.
-- uses: judged_payloads
SELECT source, message_id, event_type, sent['inventory_id'] AS inventory_id,
    sent['product_id'] AS product_id, sent['warehouse_id'] AS warehouse_id,
    sent['quantity_change']::BIGINT AS quantity_change, sent['reason'] AS reason,
    event_time AS timestamp, ingestion_time
FROM judged_payloads WHERE judged_payloads.reason IS NULL AND event_type = 'inventory'
