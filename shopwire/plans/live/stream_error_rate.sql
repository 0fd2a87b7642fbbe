-- uses: judged_messages
SELECT date_trunc('hour', ingestion_time) AS window_start, count(*) AS messages, count(error) AS invalid,
    count(*) FILTER (reason = 'unrouted') AS unrouted,
    count(*) FILTER (reason IN ('type_mismatch', 'missing_required')) AS unfit,
    count(reason) / count(*) AS reject_rate, count(*) >= 20 AND 10 * count(reason) > count(*) AS alert
FROM judged_messages GROUP BY ALL
