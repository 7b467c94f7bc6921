SELECT table_name, group_name, count(*) AS row_count
FROM (
    WITH trades AS {{silver_trades_upsert}}, quotes AS {{silver_quotes_upsert}}
    SELECT 'silver_trades' AS table_name, symbol AS group_name FROM trades
    UNION ALL SELECT 'silver_book_ticker', symbol FROM quotes
    UNION ALL SELECT 'fact_ohlcv_1m', symbol FROM {{minute_candles}}
    UNION ALL SELECT 'fact_market_metrics', symbol FROM {{daily_metrics}}
    UNION ALL SELECT 'quarantine_trades', rejection_code FROM {{quarantine_trades}}
    UNION ALL SELECT 'quarantine_book_ticker', rejection_code FROM {{quarantine_quotes}}
)
GROUP BY ALL
