-- uses: judged_messages, payload_members
SELECT coalesce(kind, 'absent') AS json_kind, m.event_type AS type_name, count(*) AS messages,
    min(ingestion_time) AS first_seen, max(ingestion_time) AS last_seen
FROM judged_messages AS m
LEFT JOIN payload_members AS p ON p.id = m.id AND p.parent IS NULL AND p.key = 'event_type'
WHERE reason = 'unrouted'
GROUP BY ALL
