-- uses: archive_files
WITH listed AS (SELECT '7c1e5a90-3b2d-4f68-9a47-d05e8c6b21f3' AS id),
bodies AS (
    SELECT ingestion_time, body,
        CASE
            WHEN NOT json_valid(body) THEN NULL
            -- DuckDB lets NaN, Infinity and trailing commas pass.
            WHEN regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
                THEN NULL
            WHEN json_type(body) = 'OBJECT' THEN body
        END AS document
    FROM event_archive LEFT JOIN archive_files USING (path, body)
),
-- Reversed, so that the last of two equal keys is found.
members AS (
    SELECT *, list_reverse(json_keys(document)) AS names,
        [CASE WHEN json_type(v) = 'VARCHAR' THEN json_extract_string(v, '$') END
            FOR v IN list_reverse(json_extract(document, '$.*'))] AS strings
    FROM bodies
),
records AS (
    SELECT 'event_archive' AS store, ingestion_time,
        strings[list_position(names, 'user_id')] AS user_id,
        strings[list_position(names, 'customer_id')] AS customer_id,
        strings[list_position(names, 'order_id')] AS order_id,
        CASE WHEN document IS NULL THEN body END AS damaged_body
    FROM members
    UNION ALL BY NAME
    SELECT 'order_events' AS store, ingestion_time, customer_id, order_id FROM order_events
    UNION ALL BY NAME
    SELECT 'user_activity_events' AS store, ingestion_time, user_id FROM user_activity_events
),
their_orders AS (SELECT order_id FROM records WHERE customer_id IN (FROM listed)),
marked AS (
    SELECT store, ingestion_time::DATE AS ingestion_date,
        coalesce(user_id IN (FROM listed), false)
            OR EXISTS (FROM listed WHERE contains(damaged_body, id)) AS is_deleted,
        coalesce(customer_id IN (FROM listed) OR order_id IN (FROM their_orders), false) AS is_theirs
    FROM records
)
SELECT store, ingestion_date,
    count(*) FILTER (is_deleted) AS deleted,
    count(*) FILTER (is_theirs AND NOT is_deleted) AS redacted,
    count(*) FILTER (NOT is_deleted) AS remaining
FROM marked GROUP BY ALL
