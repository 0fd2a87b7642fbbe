-- uses: current_order_rows
WITH durations AS (
    SELECT c.country, e.status AS stage,
        (epoch_us(min(e.ingestion_time)) - epoch_us(c.order_date)) / 3.6e9 AS hours
    FROM current_order_rows AS c JOIN order_events AS e USING (order_id)
    WHERE e.status IN ('shipped', 'delivered')
    GROUP BY order_id, c.country, c.order_date, e.status
)
SELECT country, stage, count(*) AS orders,
    list(hours ORDER BY hours)[ceil(0.5 * count(*))::BIGINT] AS median_hours,
    list(hours ORDER BY hours)[ceil(0.9 * count(*))::BIGINT] AS p90_hours,
    max(hours) AS max_hours
FROM durations WHERE hours >= 0 GROUP BY country, stage
