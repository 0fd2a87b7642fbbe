-- uses: parsed_payloads, payload_members
WITH coupons AS (
    SELECT ingestion_time, max(text) FILTER (key = 'order_id') AS order_id,
        max(text) FILTER (key = 'coupon_code') AS coupon_code
    FROM parsed_payloads JOIN payload_members USING (id)
    WHERE filed_under = 'order' AND parent IS NULL AND kind = 'string'
    GROUP BY ingestion_time
)
SELECT order_id, status, ingestion_time, coupon_code
FROM order_events LEFT JOIN coupons USING (order_id, ingestion_time)
