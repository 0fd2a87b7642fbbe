-- uses: judged_messages, judged_payloads
SELECT message_id, sent.ingestion_time, sent.reason AS reason_before, repaired.reason AS reason_after,
    CASE WHEN repaired.reason IS NULL THEN repaired.event_type || '_events' END AS table_name
FROM judged_messages AS sent JOIN judged_payloads AS repaired USING (message_id)
WHERE sent.reason IS NOT NULL AND repaired.source = 'repaired'
