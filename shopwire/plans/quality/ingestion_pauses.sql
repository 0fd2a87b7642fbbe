-- uses: stored_events
SELECT table_name, ingestion_time AS paused_at,
    lead(ingestion_time) OVER (PARTITION BY table_name ORDER BY ingestion_time) AS resumed_at,
    (epoch_us(coalesce(resumed_at, max(ingestion_time) OVER ())) - epoch_us(paused_at)) / 6e7
        AS minutes
FROM stored_events
QUALIFY minutes > 60
