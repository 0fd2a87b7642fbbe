-- uses: validate_schema, enforce_required_fields
SELECT event_type, field, 'type_mismatch' AS problem, count(*) AS messages
FROM validate_schema GROUP BY ALL
UNION ALL
SELECT event_type, field, 'missing_required', count(*) FROM enforce_required_fields GROUP BY ALL
