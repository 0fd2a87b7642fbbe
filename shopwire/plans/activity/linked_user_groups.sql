WITH RECURSIVE uses AS (
    SELECT DISTINCT user_id, 'session' AS kind, metadata.session_id AS token FROM user_activity_events
    UNION ALL
    SELECT DISTINCT user_id, 'address', ip_address FROM user_activity_events
    QUALIFY count(DISTINCT user_id) OVER (PARTITION BY ip_address) <= 5
), links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other
    FROM uses AS a JOIN uses AS b USING (kind, token)
    WHERE token <> '' AND a.user_id <> b.user_id
), reached AS (
    -- The least user of a group has no lesser neighbour, so it is enough to start from such users.
    SELECT DISTINCT user_id AS origin, user_id FROM user_activity_events
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM links WHERE other < user_id)
    UNION
    SELECT origin, other FROM reached JOIN links USING (user_id)
)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY user_id
