-- The members of each valid payload, of the objects in it and of the objects in its lists. Of
-- duplicate keys the last stays. The elements of a list are rows too, with a null key.
-- uses: parsed_payloads
WITH as_sent AS (
    SELECT id, source, key, arg_max(value, n) AS value
    FROM (
        SELECT id, source, unnest(json_keys(document)) AS key, unnest(json_extract(document, '$.*')) AS value,
            generate_subscripts(json_keys(document), 1) AS n
        FROM parsed_payloads WHERE error IS NULL)
    GROUP BY ALL
), top AS (
    SELECT id, key,
        CASE
            WHEN source <> 'repaired' OR json_type(value) <> 'VARCHAR' THEN value
            WHEN key = 'event_type' THEN to_json(translate(
                trim(value ->> '$', ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
            WHEN key = 'metadata' AND try(json_type(value ->> '$')) = 'OBJECT' THEN (value ->> '$')::JSON
            ELSE value
        END AS value
    FROM as_sent
), children AS (
    SELECT id, key AS parent, 0 AS line_no, value FROM top WHERE json_type(value) = 'OBJECT'
    UNION ALL
    SELECT id, key, generate_subscripts(json_extract(value, '$[*]'), 1), unnest(json_extract(value, '$[*]'))
    FROM top WHERE json_type(value) = 'ARRAY'
), members AS (
    SELECT id, NULL AS parent, 0 AS line_no, key, value FROM top
    UNION ALL
    SELECT id, parent, line_no, NULL, value FROM children WHERE line_no > 0
    UNION ALL
    SELECT id, parent, line_no, key, arg_max(inner_value, n)
    FROM (
        SELECT id, parent, line_no, unnest(json_keys(value)) AS key,
            unnest(json_extract(value, '$.*')) AS inner_value, generate_subscripts(json_keys(value), 1) AS n
        FROM children WHERE json_type(value) = 'OBJECT')
    GROUP BY ALL
)
SELECT id, parent, line_no, key, value ->> '$' AS text,
    CASE coalesce(json_type(value), 'NULL')
        WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number'
    END AS kind,
    max(text) FILTER (parent IS NULL AND key = 'event_type' AND kind = 'string') OVER (PARTITION BY id)
        AS event_type
FROM members
