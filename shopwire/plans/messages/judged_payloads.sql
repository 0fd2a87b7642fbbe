-- Each payload with the reason for rejecting it, if any, and the values that it sent.
-- uses: parsed_payloads, payload_members, checked_fields
WITH objects AS (
    SELECT id, line_no, bool_and(fits) AS fits,
        map_from_entries(list((field, text)) FILTER (fits AND kind <> 'null')) AS sent
    FROM checked_fields GROUP BY id, line_no
), contents AS (
    SELECT id, bool_and(fits) AS fits, any_value(sent) FILTER (line_no = 0) AS sent,
        list({
            product_id: sent['items.product_id'], product_name: sent['items.product_name'],
            quantity: sent['items.quantity']::BIGINT, price: sent['items.price']::DOUBLE
        } ORDER BY line_no) FILTER (line_no > 0) AS items
    FROM objects GROUP BY id
)
SELECT parsed_payloads.*, event_type, sent, coalesce(items, []) AS items,
    coalesce(event_type IN ('order', 'inventory', 'user_activity'), false) AS routed,
    CASE
        WHEN error IS NOT NULL THEN error
        WHEN NOT routed THEN 'unrouted'
        WHEN NOT fits THEN 'type_mismatch'
        WHEN event_type <> 'user_activity' AND sent[event_type || '_id'] IS NULL THEN 'missing_required'
        WHEN event_type <> filed_under THEN 'wrong_folder'
    END AS reason,
    coalesce(sent['order_date'], sent['timestamp'])::TIMESTAMPTZ AS event_time
FROM parsed_payloads
LEFT JOIN (SELECT DISTINCT id, event_type FROM payload_members) USING (id)
LEFT JOIN contents USING (id)
