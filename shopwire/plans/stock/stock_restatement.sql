SELECT product_id, warehouse_id,
    coalesce(sum(quantity_change) FILTER (ingestion_time <= '2025-02-26'), 0)::BIGINT AS reported_stock,
    coalesce(sum(quantity_change), 0)::BIGINT AS restated_stock,
    count(*) FILTER (ingestion_time > '2025-02-26') AS late_movements
FROM inventory_events WHERE timestamp <= '2025-02-26' GROUP BY ALL
