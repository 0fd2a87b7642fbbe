-- uses: stored_events
SELECT table_name, event_time::DATE AS event_date, count(*) AS row_count,
    max(ingestion_time) AS last_ingestion_time
FROM stored_events GROUP BY ALL
