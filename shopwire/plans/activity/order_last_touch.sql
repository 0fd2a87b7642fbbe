-- uses: current_order_rows
SELECT order_id, customer_id, order_date, timestamp AS touch_time, metadata.session_id,
    metadata.platform, activity_type
FROM current_order_rows LEFT JOIN user_activity_events
    ON user_id = customer_id AND timestamp BETWEEN order_date - INTERVAL 24 HOURS AND order_date
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY timestamp DESC,
    metadata.session_id DESC NULLS LAST, metadata.platform DESC NULLS LAST, activity_type DESC NULLS LAST) = 1
