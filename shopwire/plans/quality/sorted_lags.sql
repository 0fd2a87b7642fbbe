-- All the delays, ascending, whose quantiles are estimated.
-- uses: stored_events
SELECT table_name, ingestion_time::DATE AS ingestion_date,
    list_sort(list((epoch_us(ingestion_time) - epoch_us(event_time)) / 1e6)) AS lags
FROM stored_events WHERE event_time IS NOT NULL AND table_name <> 'order_events' GROUP BY ALL
