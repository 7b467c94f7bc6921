WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY source_table, ingestion_timestamp // 60000) AS in_minute
    FROM {{latencies}}
)
SELECT source_table, date_trunc('hour', epoch_ms(ingestion_timestamp)) AS hour_start,
    count(*) AS record_count, sum(strlen(raw_json))::BIGINT AS byte_count,
    max(in_minute) AS peak_per_minute, count(latency) AS timed_count,
    quantile_cont(latency, 0.5) AS latency_p50_ms, quantile_cont(latency, 0.95) AS latency_p95_ms,
    max(latency) AS latency_max_ms
FROM counted
GROUP BY ALL
