-- uses: accepted_orders, accepted_activity
SELECT o.message_id, order_id, customer_id, order_date, count(DISTINCT v.message_id) AS recent_views,
    max(timestamp) AS last_view_time
FROM accepted_orders AS o
LEFT JOIN (FROM accepted_activity WHERE source = 'message' AND activity_type = 'view_product') AS v
    ON user_id = customer_id AND timestamp BETWEEN order_date - INTERVAL 30 MINUTES AND order_date
WHERE o.source = 'message' AND status = 'pending'
GROUP BY ALL
