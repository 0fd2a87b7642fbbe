-- uses: current_order_rows
SELECT customer_id, count(order_id) AS orders, count(*) FILTER (status = 'cancelled') AS cancelled_orders,
    coalesce(sum(total_amount) FILTER (status IS DISTINCT FROM 'cancelled'), 0) AS spend,
    min(order_date) AS first_order_time, max(order_date) AS last_order_time,
    count(DISTINCT session_id) AS sessions, count(DISTINCT timestamp::DATE) AS active_days,
    max(timestamp) AS last_activity_time
FROM (
    SELECT customer_id, order_id, status, total_amount, order_date FROM current_order_rows
    UNION ALL BY NAME
    SELECT user_id AS customer_id, metadata.session_id, timestamp FROM user_activity_events)
WHERE customer_id IS NOT NULL GROUP BY customer_id
