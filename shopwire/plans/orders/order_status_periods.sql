-- uses: sequenced_order_rows
WITH runs AS (
    SELECT *, step - row_number() OVER (PARTITION BY order_id, status ORDER BY step) AS run
    FROM sequenced_order_rows
)
SELECT order_id, (row_number() OVER in_turn)::INT AS period_no, status, min(ingestion_time) AS valid_from,
    lead(min(ingestion_time)) OVER in_turn AS valid_to, count(*) AS messages
FROM runs GROUP BY order_id, status, run
WINDOW in_turn AS (PARTITION BY order_id ORDER BY min(step))
