SELECT * EXCLUDE (event_type),
    coalesce(quantity_change NOT BETWEEN -100 AND 100, false) AS quantity_out_of_range,
    coalesce(reason NOT IN ('restock', 'sale', 'return', 'damage'), false) AS reason_unlisted
FROM inventory_events
