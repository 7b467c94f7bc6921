WITH trades AS {{silver_trades_load}}, quotes AS {{silver_quotes_load}}
SELECT 'silver_trades_load' AS job_name, 'success' AS outcome,
    (SELECT count(*) FROM bronze_trades) AS rows_read,
    (SELECT count(*) FROM trades) AS rows_written,
    (SELECT count(*) FROM {{quarantine_trades}}) AS rows_rejected
UNION ALL
SELECT 'silver_quotes_load', 'success', (SELECT count(*) FROM bronze_book_ticker),
    (SELECT count(*) FROM quotes), (SELECT count(*) FROM {{quarantine_quotes}})
UNION ALL
SELECT 'gold_ohlcv_1m', 'success', (SELECT count(*) FROM trades),
    (SELECT count(*) FROM {{minute_candles}}), 0
UNION ALL
SELECT 'gold_market_metrics', 'success', (SELECT count(*) FROM quotes),
    (SELECT count(*) FROM {{daily_metrics}}), 0
