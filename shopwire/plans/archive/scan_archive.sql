-- uses: archive_files
SELECT * FROM archive_files
WHERE event_type = 'order' AND ingestion_time >= '2025-02-20 06:30:00' AND ingestion_time < '2025-02-22'
