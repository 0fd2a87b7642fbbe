-- uses: judged_messages, payload_members, known_fields
SELECT m.event_type, coalesce(parent, '') AS parent, key AS key_name, kind AS json_kind,
    count(DISTINCT id) AS messages, min(ingestion_time) AS first_seen, max(ingestion_time) AS last_seen
FROM judged_messages AS m JOIN payload_members AS p USING (id)
WHERE routed AND key IS NOT NULL
    AND CASE
        WHEN parent IS NULL THEN key NOT IN ('event_type', 'ingestion_time')
        WHEN m.event_type = 'order' THEN parent = if(line_no > 0, 'items', 'shipping_address')
        WHEN m.event_type = 'user_activity' THEN parent = 'metadata' AND line_no = 0
    END
    AND NOT EXISTS (
        SELECT 1 FROM known_fields AS k
        WHERE k.event_type = m.event_type AND k.parent IS NOT DISTINCT FROM p.parent AND k.key = p.key)
GROUP BY ALL
