-- uses: judged_messages
SELECT message_id, ingestion_time, json_exists(document, '$.ingestion_time') AS overrides_producer
FROM judged_messages WHERE error IS NULL
