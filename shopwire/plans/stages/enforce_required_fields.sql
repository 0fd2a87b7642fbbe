-- uses: judged_messages, checked_fields
SELECT message_id, event_type, event_type || '_id' AS field
FROM judged_messages AS m
WHERE event_type IN ('order', 'inventory') AND NOT EXISTS (
    SELECT 1 FROM checked_fields AS f
    WHERE f.id = m.id AND f.field = m.event_type || '_id' AND f.kind <> 'null')
