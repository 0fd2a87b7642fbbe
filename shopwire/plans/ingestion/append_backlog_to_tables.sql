-- uses: stored_events, judged_messages
SELECT table_name, event_time::DATE AS event_date, count(*) FILTER (NOT added) AS rows_before,
    count(*) FILTER (added) AS rows_added, count(*) AS rows_after
FROM (
    SELECT table_name, event_time, false AS added FROM stored_events
    UNION ALL
    SELECT event_type || '_events', event_time, true FROM judged_messages WHERE reason IS NULL)
GROUP BY ALL
