-- uses: accepted_activity
SELECT time_bucket(INTERVAL 15 MINUTES, timestamp) - to_minutes(minutes_back) AS window_start,
    metadata.platform, count(*) AS events, count(DISTINCT user_id) AS users
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM accepted_activity)
WHERE source = 'message' AND timestamp IS NOT NULL
GROUP BY ALL
