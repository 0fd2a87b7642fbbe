SELECT order_id, status, o.ingestion_time AS order_ingestion_time, product_id, warehouse_id,
    quantity_change, reason, timestamp AS movement_time
FROM order_events AS o JOIN inventory_events ON order_id = inventory_id
