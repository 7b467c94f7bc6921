WITH counted AS (
    SELECT source_table, count(kafka_offset) AS rows_checked,
        unnest(['broken_schema', 'bad_value', 'duplicate', 'delayed']) AS check_name,
        unnest([
            count(*) FILTER (rejection_code = 'PARSING_ERROR'),
            count(*) FILTER (rejection_code <> 'PARSING_ERROR'),
            count(*) FILTER (rejection_code IS NULL)
                - count(DISTINCT (symbol, id)) FILTER (rejection_code IS NULL),
            count(*) FILTER (rejection_code IS NULL AND tick_time < ingestion_timestamp - 60000)
        ]) AS violations
    FROM (SELECT unnest(['bronze_trades', 'bronze_book_ticker']) AS source_table)
    LEFT JOIN {{checked_ticks}} USING (source_table)
    GROUP BY source_table
)
SELECT source_table, check_name, rows_checked, violations, violations = 0 AS passed FROM counted
