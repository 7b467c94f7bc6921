-- The counts of each stage of the one "run" that the including statement defines. The run gets the
-- bronze rows ingested from its start until before its stop, and all earlier ones are merged.
WITH trades_so_far AS (SELECT bronze_trades.* FROM bronze_trades, run WHERE ingestion_timestamp < stop),
quotes_so_far AS (
    SELECT bronze_book_ticker.* FROM bronze_book_ticker, run WHERE ingestion_timestamp < stop
), trades AS (
    WITH bronze_trades AS (SELECT * FROM trades_so_far) SELECT * FROM {{silver_trades_upsert}}
), quotes AS (
    WITH bronze_book_ticker AS (SELECT * FROM quotes_so_far) SELECT * FROM {{silver_quotes_upsert}}
)
SELECT stage, row_count::BIGINT AS row_count, flagged_count::BIGINT AS flagged_count,
    alert_count::BIGINT AS alert_count
FROM (
    WITH bronze_trades AS (
        SELECT trades_so_far.* FROM trades_so_far, run WHERE ingestion_timestamp >= start
    ), bronze_book_ticker AS (
        SELECT quotes_so_far.* FROM quotes_so_far, run WHERE ingestion_timestamp >= start
    ), delivered AS {{checked_ticks}},
    keys AS (SELECT DISTINCT source_table, symbol, id FROM delivered WHERE rejection_code IS NULL),
    silver_trades AS (
        SELECT * FROM trades SEMI JOIN keys
            ON source_table = 'bronze_trades' AND keys.symbol = trades.symbol AND id = trade_id
    ), silver_book_ticker AS (
        SELECT * FROM quotes SEMI JOIN keys
            ON source_table <> 'bronze_trades' AND keys.symbol = quotes.symbol AND id = update_id
    ), checks AS (
        SELECT 'bronze_gate' AS stage, * FROM {{bronze_quality_gate}}
        UNION ALL
        SELECT 'silver_gate', * FROM {{silver_quality_gate}}
    )
    SELECT stage, sum(rows_checked) FILTER (check_name = 'duplicate') AS row_count,
        sum(violations) AS flagged_count, count_if(NOT passed) AS alert_count
    FROM checks GROUP BY stage
    UNION ALL
    SELECT 'silver', (SELECT count(*) FROM keys), count(rejection_code), 0 FROM delivered
    UNION ALL
    SELECT 'gold', count(*) + (SELECT count(*) FROM {{daily_metrics}}), 0, 0 FROM {{minute_candles}}
)
