-- The known fields that each routed payload holds, and whether they fit their type.
-- uses: payload_members, known_fields
SELECT m.id, m.event_type, m.line_no, m.text, m.kind, concat_ws('.', m.parent, m.key) AS field,
    regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') AS is_number,
    coalesce(CASE
        WHEN kind = 'null' THEN m.key IS NOT NULL
        WHEN wanted = 'double' THEN is_number AND isfinite(try_cast(text AS DOUBLE))
        WHEN wanted = 'bigint' THEN is_number AND try_cast(text AS BIGINT) = try_cast(text AS DECIMAL(38, 18))
        WHEN wanted = 'timestamp' THEN try_cast(text AS TIMESTAMPTZ) IS NOT NULL AND regexp_full_match(
            text, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
        ELSE kind = wanted
    END, false) AS fits
FROM payload_members AS m
JOIN known_fields AS k ON k.event_type = m.event_type
    AND k.parent IS NOT DISTINCT FROM m.parent AND k.key IS NOT DISTINCT FROM m.key
