-- uses: report_days, sequenced_order_rows
WITH closing AS (
    SELECT day, order_id, status, order_date
    FROM report_days JOIN sequenced_order_rows ON ingestion_time < (day + 1)::TIMESTAMPTZ
    QUALIFY step = max(step) OVER (PARTITION BY day, order_id)
)
SELECT day, status, count(order_id) AS orders,
    count(*) FILTER (order_date < (day + 1)::TIMESTAMPTZ - INTERVAL 168 HOURS) AS older_than_week
FROM (SELECT day, unnest(['pending', 'processing', 'shipped']) AS status FROM report_days)
LEFT JOIN closing USING (day, status)
GROUP BY day, status
