-- The fields that each event type's table takes from a message. A null key is a list element.
SELECT * FROM (VALUES
    ('order', NULL, 'order_id', 'string'),
    ('order', NULL, 'customer_id', 'string'),
    ('order', NULL, 'order_date', 'timestamp'),
    ('order', NULL, 'status', 'string'),
    ('order', NULL, 'items', 'array'),
    ('order', 'items', NULL, 'object'),
    ('order', 'items', 'product_id', 'string'),
    ('order', 'items', 'product_name', 'string'),
    ('order', 'items', 'quantity', 'bigint'),
    ('order', 'items', 'price', 'double'),
    ('order', NULL, 'shipping_address', 'object'),
    ('order', 'shipping_address', 'street', 'string'),
    ('order', 'shipping_address', 'city', 'string'),
    ('order', 'shipping_address', 'country', 'string'),
    ('order', NULL, 'total_amount', 'double'),
    ('inventory', NULL, 'inventory_id', 'string'),
    ('inventory', NULL, 'product_id', 'string'),
    ('inventory', NULL, 'warehouse_id', 'string'),
    ('inventory', NULL, 'quantity_change', 'bigint'),
    ('inventory', NULL, 'reason', 'string'),
    ('inventory', NULL, 'timestamp', 'timestamp'),
    ('user_activity', NULL, 'user_id', 'string'),
    ('user_activity', NULL, 'activity_type', 'string'),
    ('user_activity', NULL, 'ip_address', 'string'),
    ('user_activity', NULL, 'user_agent', 'string'),
    ('user_activity', NULL, 'timestamp', 'timestamp'),
    ('user_activity', NULL, 'metadata', 'object'),
    ('user_activity', 'metadata', 'session_id', 'string'),
    ('user_activity', 'metadata', 'platform', 'string')
) AS fields (event_type, parent, key, wanted)
