-- The exact figures that the user sketches estimate.
SELECT period.grain, period.period_start, platform, count(*) AS events, count(DISTINCT user_id) AS users
FROM (
    SELECT user_id, metadata.platform, unnest([
        {grain: 'day', period_start: timestamp::DATE},
        {grain: 'week', period_start: date_trunc('week', timestamp)::DATE},
        {grain: 'all', period_start: NULL}
    ]) AS period
    FROM user_activity_events WHERE user_id IS NOT NULL AND timestamp IS NOT NULL)
GROUP BY ALL
