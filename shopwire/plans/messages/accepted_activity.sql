-- The accepted activity payloads of every source, as rows of the activity table.
-- uses: judged_payloads
SELECT source, message_id, event_type, sent['user_id'] AS user_id,
    sent['activity_type'] AS activity_type, sent['ip_address'] AS ip_address,
    sent['user_agent'] AS user_agent, event_time AS timestamp,
    CASE WHEN sent['metadata'] IS NOT NULL THEN {
        session_id: sent['metadata.session_id'], platform: sent['metadata.platform']
    } END AS metadata,
    ingestion_time
FROM judged_payloads WHERE reason IS NULL AND event_type = 'user_activity'
