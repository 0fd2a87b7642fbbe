-- uses: judged_messages
SELECT message_id, error, event_type,
    CASE WHEN error IS NULL THEN list_unique(json_keys(document))::INT END AS keys
FROM judged_messages
