-- What compacting the archive keeps and sets aside per hour. The number of new files is free.
-- uses: parsed_payloads
SELECT filed_under AS event_type, date_trunc('hour', ingestion_time) AS ingestion_hour,
    count(*) - count(error) AS events, count(error) AS set_aside
FROM parsed_payloads WHERE source = 'file'
GROUP BY ALL
