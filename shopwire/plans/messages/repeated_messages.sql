WITH numbered AS (
    SELECT publish_time,
        row_number() OVER (PARTITION BY message_id) > 1 AS is_redelivery,
        dense_rank() OVER (PARTITION BY value ORDER BY publish_time, message_id) > 1 AS is_resent
    FROM raw_messages
)
SELECT publish_time::DATE AS publish_date, count(*) AS deliveries,
    count(*) FILTER (is_redelivery) AS redelivered,
    count(*) FILTER (is_resent AND NOT is_redelivery) AS resent
FROM numbered GROUP BY ALL
