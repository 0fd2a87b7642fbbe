-- uses: sequenced_order_rows
WITH snapshots AS (
    SELECT * FROM sequenced_order_rows
    JOIN (VALUES ('removed', '2025-02-26'), ('added', '2025-03-01')) AS instants (change, instant)
        ON ingestion_time <= instant::TIMESTAMPTZ
    QUALIFY step = max(step) OVER (PARTITION BY change, order_id)
)
SELECT change, order_id, customer_id, order_date, status, item_count, country, total_amount, ingestion_time
FROM snapshots
QUALIFY count(*) OVER (PARTITION BY
    event_type, order_id, customer_id, order_date, status, items, shipping_address, total_amount) = 1
