WITH known AS (
    SELECT 'bronze_trades' AS source_table, symbol, trade_id AS id, true AS is_known
    FROM silver_trades
    UNION
    SELECT 'bronze_book_ticker', symbol, update_id, true FROM silver_book_ticker
), stored AS (
    SELECT 'bronze_trades' AS source_table, count(*) AS rows_stored FROM {{silver_trades_upsert}}
    UNION ALL
    SELECT 'bronze_book_ticker', count(*) FROM {{silver_quotes_upsert}}
), counted AS (
    SELECT source_table, rows_stored, count(kafka_offset) AS rows_read,
        count(rejection_code) AS rows_rejected,
        count(DISTINCT (symbol, id)) FILTER (id IS NOT NULL AND rejection_code IS NULL) AS keys,
        count(DISTINCT (symbol, id)) FILTER (is_known AND rejection_code IS NULL) AS keys_matched
    FROM stored
    LEFT JOIN {{checked_ticks}} USING (source_table)
    LEFT JOIN known USING (source_table, symbol, id)
    GROUP BY ALL
)
SELECT source_table, rows_read, rows_rejected,
    rows_read - rows_rejected - keys AS duplicates_removed,
    keys_matched, keys - keys_matched AS keys_inserted, rows_stored
FROM counted
