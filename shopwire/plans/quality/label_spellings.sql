WITH labels (table_name, field, spelling) AS (
    SELECT 'order_events', 'status', status FROM order_events
    UNION ALL
    SELECT 'order_events', 'shipping_address.country', shipping_address.country FROM order_events
    UNION ALL
    SELECT 'inventory_events', 'reason', reason FROM inventory_events
    UNION ALL
    SELECT 'user_activity_events', 'activity_type', activity_type FROM user_activity_events
    UNION ALL
    SELECT 'user_activity_events', 'metadata.platform', metadata.platform FROM user_activity_events
), counts AS (
    SELECT *, count(*) AS row_count FROM labels WHERE spelling IS NOT NULL GROUP BY ALL
)
SELECT *, first(spelling) OVER alike AS usual_spelling, first(row_count) OVER alike AS usual_row_count
FROM counts
WINDOW alike AS (
    PARTITION BY table_name, field,
        lower(regexp_replace(nfc_normalize(spelling), '[ \t\n\r_-]', '', 'g'))
    ORDER BY row_count DESC, spelling)
QUALIFY spelling <> usual_spelling
