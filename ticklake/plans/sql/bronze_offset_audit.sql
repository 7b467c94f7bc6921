WITH landed AS (
    SELECT 'bronze_trades' AS source_table, * FROM bronze_trades
    UNION ALL
    SELECT 'bronze_book_ticker', * FROM bronze_book_ticker
), chained AS (
    SELECT *, greatest(0, kafka_offset - 1 - lag(kafka_offset) OVER (
        PARTITION BY source_table, kafka_partition ORDER BY kafka_offset)) AS gap
    FROM landed
)
SELECT source_table, kafka_partition, min(kafka_offset) AS first_offset,
    max(kafka_offset) AS last_offset, count(*) AS row_count,
    count(*) - count(DISTINCT kafka_offset) AS repeated_rows, sum(gap)::BIGINT AS missing_offsets,
    count(*) FILTER (gap > 0) AS gap_count, max(gap) AS longest_gap
FROM chained
GROUP BY ALL
