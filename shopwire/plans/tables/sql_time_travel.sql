-- uses: sequenced_order_rows
WITH present AS (
    FROM sequenced_order_rows WHERE ingestion_time <= '2025-03-01'
    QUALIFY step = max(step) OVER (PARTITION BY order_id)
), past AS (
    FROM sequenced_order_rows WHERE ingestion_time <= '2025-02-26'
    QUALIFY step = max(step) OVER (PARTITION BY order_id)
)
SELECT past.step IS NOT NULL AS existed_then, past.status AS status_then, present.status AS status_now,
    count(*) AS orders,
    count(*) FILTER (order_id IN (
        SELECT inventory_id FROM inventory_events WHERE ingestion_time <= '2025-02-28'
    )) AS booked_orders,
    count(*) FILTER (present.customer_id IN (
        SELECT user_id FROM user_activity_events WHERE ingestion_time <= '2025-02-22'
    )) AS known_customer_orders
FROM present LEFT JOIN past USING (order_id)
GROUP BY 1, 2, 3
