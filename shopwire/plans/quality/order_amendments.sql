SELECT order_id, count(*) AS messages,
    count(DISTINCT {v: customer_id}) > 1 AS customer_id_changed,
    count(DISTINCT {v: order_date}) > 1 AS order_date_changed,
    count(DISTINCT {v: items}) > 1 AS items_changed,
    count(DISTINCT {v: shipping_address}) > 1 AS shipping_address_changed,
    count(DISTINCT {v: total_amount}) > 1 AS total_amount_changed
FROM order_events GROUP BY order_id
HAVING count(DISTINCT (customer_id, order_date, items, shipping_address, total_amount)) > 1
