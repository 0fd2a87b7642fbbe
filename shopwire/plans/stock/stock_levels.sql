SELECT product_id, warehouse_id, coalesce(sum(quantity_change), 0)::BIGINT AS stock,
    count(*) AS movements, max(timestamp) AS last_movement_time
FROM inventory_events GROUP BY ALL
