WITH steps AS (
    SELECT DISTINCT order_id, status, ingestion_time,
        list_position(['pending', 'processing', 'shipped', 'delivered'], status) AS rank
    FROM order_events
)
SELECT order_id, late.status, late.ingestion_time, earlier.status AS reached_status,
    earlier.ingestion_time AS reached_at
FROM steps AS late JOIN steps AS earlier USING (order_id)
WHERE earlier.ingestion_time < late.ingestion_time AND earlier.rank > late.rank
QUALIFY row_number() OVER (
    PARTITION BY order_id, late.status, late.ingestion_time ORDER BY earlier.rank DESC, reached_at) = 1
