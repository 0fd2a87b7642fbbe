WITH carts AS (
    SELECT user_id, metadata.session_id, min(timestamp) AS first_added, max(timestamp) AS last_added,
        count(DISTINCT timestamp) AS additions
    FROM user_activity_events
    WHERE activity_type = 'add_to_cart' AND user_id IS NOT NULL AND metadata.session_id IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM carts
WHERE last_added + INTERVAL 24 HOURS < '2025-03-01' AND NOT EXISTS (
    SELECT 1 FROM order_events
    WHERE customer_id = user_id AND order_date BETWEEN first_added AND last_added + INTERVAL 24 HOURS)
