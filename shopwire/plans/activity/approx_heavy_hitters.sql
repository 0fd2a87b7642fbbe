SELECT field, field_value, count(*) AS approx_events,
    (sum(count(*)) OVER (PARTITION BY field))::BIGINT AS total_events
FROM user_activity_events UNPIVOT (field_value FOR field IN (user_id, ip_address))
GROUP BY field, field_value
QUALIFY 100 * approx_events >= total_events
