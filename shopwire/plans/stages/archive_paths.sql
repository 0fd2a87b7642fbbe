-- uses: judged_messages
SELECT 'archive/' || event_type || strftime(ingestion_time, '/%Y/%m/%d/%H/%M/')
        || event_type || strftime(ingestion_time, '_%Y%m%d%H%M%S%f.json') AS path,
    count(*) AS events
FROM judged_messages WHERE routed GROUP BY ALL
