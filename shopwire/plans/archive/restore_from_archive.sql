-- uses: reconcile_archive_with_tables
SELECT event_type || '_events' AS table_name, ingestion_hour::DATE AS ingestion_date,
    sum(only_in_archive)::BIGINT AS recovered, sum(only_in_table)::BIGINT AS removed
FROM reconcile_archive_with_tables
WHERE ingestion_hour >= '2025-02-22' AND ingestion_hour < '2025-03-01'
GROUP BY ALL HAVING recovered + removed > 0
