-- uses: judged_messages
SELECT message_id, event_type, ingestion_time, document AS payload FROM judged_messages WHERE error IS NULL
