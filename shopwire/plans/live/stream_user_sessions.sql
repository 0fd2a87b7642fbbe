-- uses: accepted_activity
WITH events AS (
    SELECT user_id, timestamp, lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) AS previous
    FROM accepted_activity WHERE source = 'message' AND user_id IS NOT NULL AND timestamp IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (timestamp > previous + INTERVAL 30 MINUTES)
        OVER (PARTITION BY user_id ORDER BY timestamp) AS visit
    FROM events
)
SELECT user_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS events
FROM numbered GROUP BY user_id, visit
