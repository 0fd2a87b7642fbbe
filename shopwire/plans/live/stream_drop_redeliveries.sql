-- uses: judged_messages
SELECT DISTINCT message_id, event_type,
    coalesce(sent['order_id'], sent['inventory_id'], sent['user_id']) AS entity_id, event_time, ingestion_time
FROM judged_messages WHERE reason IS NULL
