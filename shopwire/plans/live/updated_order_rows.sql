-- The last row of each order, over the order table and the accepted messages of the backlog.
-- uses: accepted_orders
SELECT *, coalesce(len(items), 0)::INT AS item_count, shipping_address.country
FROM (
    FROM order_events
    UNION ALL
    SELECT * EXCLUDE (source, message_id) FROM accepted_orders WHERE source = 'message')
QUALIFY count(*) OVER (PARTITION BY order_id) = row_number() OVER (PARTITION BY order_id ORDER BY
    ingestion_time,
    list_position(['pending', 'processing', 'shipped', 'delivered'], status) NULLS FIRST,
    status NULLS FIRST, customer_id NULLS FIRST, order_date NULLS FIRST, total_amount NULLS FIRST,
    list_transform([shipping_address], lambda a: (a IS NOT NULL, a.street IS NOT NULL, a.street,
        a.city IS NOT NULL, a.city, a.country IS NOT NULL, a.country)),
    list_transform(items, lambda i: (i IS NOT NULL, i.product_id IS NOT NULL, i.product_id,
        i.product_name IS NOT NULL, i.product_name, i.quantity IS NOT NULL, i.quantity,
        i.price IS NOT NULL, i.price)) NULLS FIRST)
