-- uses: stored_events
SELECT table_name, event_time::DATE AS event_date, count(*) AS row_count,
    count(DISTINCT cluster_key) AS cluster_keys
FROM stored_events GROUP BY ALL
