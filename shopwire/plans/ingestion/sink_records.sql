-- One row per record that ingesting the backlog leaves in any sink.
-- uses: judged_messages
SELECT event_type || '_events' AS sink, event_time::DATE AS day, ingestion_time
FROM judged_messages WHERE reason IS NULL
UNION ALL
SELECT 'archive/' || event_type, ingestion_time::DATE, ingestion_time
FROM judged_messages WHERE routed
UNION ALL
SELECT 'rejected_records', ingestion_time::DATE, ingestion_time
FROM judged_messages WHERE reason IS NOT NULL
