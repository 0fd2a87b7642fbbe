-- uses: accepted_orders
SELECT order_id, min(ingestion_time) FILTER (status = 'pending') AS pending_since,
    pending_since + INTERVAL 48 HOURS AS deadline
FROM accepted_orders WHERE source = 'message'
GROUP BY order_id
HAVING deadline < (SELECT max(publish_time) FROM raw_messages)
    AND coalesce(min(ingestion_time) FILTER (status IN ('shipped', 'delivered', 'cancelled')) > deadline, true)
