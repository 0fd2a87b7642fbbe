-- uses: judged_messages, checked_fields
SELECT message_id, event_type, field
FROM judged_messages JOIN (SELECT DISTINCT id, field FROM checked_fields WHERE NOT fits) USING (id)
