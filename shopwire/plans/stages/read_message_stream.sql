SELECT date_trunc('hour', publish_time) AS publish_hour, count(*) AS deliveries,
    sum(octet_length(value))::BIGINT AS bytes
FROM raw_messages GROUP BY ALL
