SELECT warehouse_id, count(*) AS movements,
    count(*) FILTER (timestamp IS NULL) AS undated,
    count(*) FILTER (timestamp > ingestion_time) AS dated_ahead,
    count(*) FILTER (ingestion_time > timestamp + INTERVAL 1 HOUR) AS late,
    count(*) FILTER (timestamp = date_trunc('hour', timestamp)) AS on_the_hour,
    max(ingestion_time) AS last_report_time
FROM inventory_events GROUP BY warehouse_id
