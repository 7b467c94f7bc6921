WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY source_table, symbol, id, rejection_code
        ORDER BY ingestion_timestamp DESC, kafka_partition DESC, kafka_offset DESC) AS place
    FROM {{checked_ticks}}
)
SELECT source_table, bronze_symbol AS symbol, partition_date, count(*) AS rows_read,
    count(rejection_code) AS rows_rejected,
    count(*) FILTER (rejection_code IS NULL AND place > 1) AS duplicates_removed,
    count(*) FILTER (rejection_code IS NULL AND place = 1) AS rows_kept
FROM ranked
GROUP BY source_table, bronze_symbol, partition_date
