-- uses: accepted_activity
SELECT event_type, user_id, activity_type, ip_address, user_agent, timestamp, metadata.*,
    ingestion_time, timestamp::DATE AS event_date
FROM accepted_activity WHERE source = 'message'
