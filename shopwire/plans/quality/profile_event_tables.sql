-- uses: known_fields
WITH fields AS (
    SELECT event_type || '_events' AS table_name, concat_ws('.', parent, key) AS field,
        parent IS NOT DISTINCT FROM 'items' AS per_item
    FROM known_fields WHERE wanted NOT IN ('array', 'object')
    UNION
    SELECT event_type || '_events', unnest(['event_type', 'ingestion_time']), false FROM known_fields
), documents AS (
    SELECT 'order_events' AS table_name, false AS per_item, to_json(order_events) AS document
    FROM order_events
    UNION ALL SELECT 'order_events', true, to_json({items: unnest(items)}) FROM order_events
    UNION ALL SELECT 'inventory_events', false, to_json(inventory_events) FROM inventory_events
    UNION ALL SELECT 'user_activity_events', false, to_json(user_activity_events) FROM user_activity_events
)
SELECT table_name, field, count(document) AS value_count, count(document) - count(value) AS null_count,
    count(*) FILTER (value = '') AS empty_count, count(DISTINCT value) AS distinct_count
FROM (
    SELECT *, json_extract_string(document, '$.' || field) AS value
    FROM fields LEFT JOIN documents USING (table_name, per_item))
GROUP BY table_name, field
