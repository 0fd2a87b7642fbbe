SELECT order_id, status, ingestion_time, line_no::INT AS line_no, item.product_id, item.quantity,
    (SELECT sum(coalesce(quantity_change, 0))::BIGINT FROM inventory_events AS m
        WHERE m.product_id = item.product_id) AS net_stock
FROM order_events JOIN unnest(items) WITH ORDINALITY AS line (item, line_no) ON true
