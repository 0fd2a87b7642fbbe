-- uses: stored_events
SELECT *, sum(row_count) OVER (whole_day ORDER BY days_late) / sum(row_count) OVER whole_day AS share_arrived
FROM (
    SELECT table_name, event_time::DATE AS event_date,
        (ingestion_time::DATE - event_time::DATE)::INT AS days_late, count(*) AS row_count
    FROM stored_events WHERE event_time IS NOT NULL GROUP BY ALL)
WINDOW whole_day AS (PARTITION BY table_name, event_date)
