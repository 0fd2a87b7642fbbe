WITH steps AS (
    SELECT DISTINCT metadata.session_id, timestamp, activity_type FROM user_activity_events
    WHERE metadata.session_id IS NOT NULL AND timestamp IS NOT NULL AND activity_type IS NOT NULL
), moves AS (
    SELECT activity_type AS from_activity, lead(activity_type) OVER in_turn AS to_activity,
        (epoch_us(lead(timestamp) OVER in_turn) - epoch_us(timestamp)) / 1e6 AS seconds
    FROM steps WINDOW in_turn AS (PARTITION BY session_id ORDER BY timestamp, activity_type)
)
SELECT from_activity, to_activity, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_activity) AS share, avg(seconds) AS mean_seconds
FROM moves GROUP BY from_activity, to_activity
