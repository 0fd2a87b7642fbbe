-- uses: stored_events, judged_payloads, judged_messages, accepted_orders, redrive_rejected_messages
WITH rejected AS (
    SELECT message_id FROM judged_messages WHERE reason IS NOT NULL
), all_orders AS (
    FROM order_events
    UNION ALL
    SELECT * EXCLUDE (source, message_id) FROM accepted_orders WHERE source = 'message'
    UNION ALL
    SELECT * EXCLUDE (source, message_id)
    FROM accepted_orders SEMI JOIN rejected USING (message_id) WHERE source = 'repaired'
), latest AS (
    FROM all_orders
    QUALIFY 1 = row_number() OVER (PARTITION BY order_id ORDER BY ingestion_time DESC,
        list_position(['pending', 'processing', 'shipped', 'delivered'], status) DESC NULLS LAST,
        status DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST,
        total_amount DESC NULLS LAST)
), stored (store, time, revenue) AS (
    SELECT table_name, event_time, NULL FROM stored_events
    UNION ALL
    SELECT event_type || '_events', event_time, NULL FROM judged_messages WHERE reason IS NULL
    UNION ALL
    SELECT event_type || '_events', event_time, NULL
    FROM judged_payloads JOIN rejected USING (message_id)
    WHERE source = 'repaired' AND reason IS NULL
    UNION ALL
    SELECT 'rejected_records', ingestion_time, NULL
    FROM redrive_rejected_messages WHERE reason_after IS NOT NULL
    UNION ALL
    SELECT 'daily_revenue', order_date, coalesce(total_amount, 0) FROM latest
)
SELECT store, time::DATE AS day, count(*) AS records, sum(revenue) AS revenue
FROM stored GROUP BY ALL
