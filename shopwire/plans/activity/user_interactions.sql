SELECT user_id, activity_type, ip_address, user_agent, timestamp, metadata.*, ingestion_time
FROM user_activity_events
WHERE timestamp >= '2025-02-01' AND timestamp < '2025-03-01'
    AND user_id = '7c1e5a90-3b2d-4f68-9a47-d05e8c6b21f3' AND activity_type = 'view_product'
