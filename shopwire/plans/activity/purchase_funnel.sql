WITH logins AS (
    SELECT user_id, timestamp::DATE AS login_date, min(timestamp) AS login_at
    FROM user_activity_events
    WHERE activity_type = 'login' AND user_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL
), views AS (
    SELECT *, (
        SELECT min(timestamp) FROM user_activity_events AS a
        WHERE a.user_id = logins.user_id AND activity_type = 'view_product'
            AND timestamp >= login_at AND timestamp < login_at + INTERVAL 24 HOURS
    ) AS view_at
    FROM logins
), purchases AS (
    SELECT *, (
        SELECT min(order_date) FROM order_events
        WHERE customer_id = user_id AND order_date >= view_at AND order_date < login_at + INTERVAL 24 HOURS
    ) AS order_at
    FROM views
)
SELECT login_date, count(*) AS logged_in, count(view_at) AS viewed, count(order_at) AS ordered
FROM purchases GROUP BY login_date
