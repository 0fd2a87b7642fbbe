WITH weeks AS (
    SELECT user_id, date_trunc('week', timestamp)::DATE AS week,
        min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM user_activity_events
    WHERE user_id IS NOT NULL AND timestamp >= '2025-01-13' AND timestamp < '2025-03-01'
), cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM weeks GROUP BY ALL)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_offset, cohort_size,
    count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention
FROM weeks JOIN cohorts USING (cohort_week)
GROUP BY 1, 2, 3
