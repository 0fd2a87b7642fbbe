-- uses: judged_messages
SELECT message_id, event_type, reason, ingestion_time, hex(value) AS value_hex
FROM judged_messages WHERE reason IS NOT NULL
