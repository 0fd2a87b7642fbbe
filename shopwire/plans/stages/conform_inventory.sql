-- uses: judged_messages
SELECT message_id, sent['inventory_id'] AS inventory_id, sent['product_id'] AS product_id,
    sent['warehouse_id'] AS warehouse_id, sent['quantity_change']::BIGINT AS quantity_change,
    sent['reason'] AS reason, event_time AS timestamp
FROM judged_messages WHERE event_type = 'inventory'
