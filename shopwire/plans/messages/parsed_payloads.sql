-- Every payload that ingestion may judge, with the error if it isn't one JSON object: the backlog
-- as sent, the backlog as a redrive would repair it, and the bodies of archive files.
-- uses: archive_files
WITH payloads AS (
    SELECT 'message' AS source, message_id, NULL AS filed_under, publish_time AS ingestion_time, value
    FROM raw_messages
    UNION ALL
    SELECT DISTINCT 'repaired', message_id, NULL, publish_time,
        unhex(regexp_replace(hex(value), '^EFBBBF', ''))
    FROM raw_messages
    UNION ALL
    SELECT 'file', NULL, event_type, ingestion_time, encode(body) FROM archive_files
)
SELECT row_number() OVER () AS id, *,
    try(decode(value)) AS document,
    CASE
        WHEN document IS NULL THEN 'invalid_utf8'
        WHEN NOT json_valid(document) THEN 'invalid_json'
        -- DuckDB lets NaN, Infinity and trailing commas pass.
        WHEN regexp_matches(regexp_replace(document, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
            THEN 'invalid_json'
        WHEN json_type(document) <> 'OBJECT' THEN 'not_an_object'
    END AS error
FROM payloads
