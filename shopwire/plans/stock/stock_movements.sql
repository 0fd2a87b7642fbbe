SELECT * EXCLUDE (event_type) FROM inventory_events
WHERE timestamp >= '2025-01-27 12:00:00' AND timestamp < '2025-02-24 12:00:00'
    AND product_id = 'e4b07d52-91ac-4c3e-b6f8-2a7d19c05e64'
