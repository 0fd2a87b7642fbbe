-- uses: stored_events
WITH hours AS (
    SELECT unnest(['order_events', 'inventory_events', 'user_activity_events']) AS table_name, ingestion_hour
    FROM range(TIMESTAMPTZ '2025-01-13', TIMESTAMPTZ '2025-03-01', INTERVAL 1 HOUR) AS span (ingestion_hour)
), counts AS (
    SELECT hours.*, count(ingestion_time) AS row_count
    FROM hours LEFT JOIN stored_events AS e
        ON e.table_name = hours.table_name AND date_trunc('hour', ingestion_time) = ingestion_hour
    GROUP BY ALL
)
SELECT *,
    (median(row_count) OVER (PARTITION BY table_name, hour(ingestion_hour) ORDER BY ingestion_hour
        ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))::BIGINT AS expected,
    CASE
        WHEN expected >= 10 AND 4 * row_count < expected THEN 'drop'
        WHEN expected >= 10 AND row_count > 2 * expected THEN 'spike'
        ELSE 'none'
    END AS alert
FROM counts QUALIFY ingestion_hour >= '2025-01-20'
