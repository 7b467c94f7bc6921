SELECT 'fact_ohlcv_1m' AS fact_table, symbol, strftime(trade_dt, '%Y-%m-%d') AS fact_date,
    count(*) AS fact_rows, sum(trade_count)::BIGINT AS source_rows
FROM {{gold_ohlcv_1m}}
GROUP BY ALL
UNION ALL
SELECT 'fact_market_metrics', symbol, partition_date, 1, ticker_count FROM {{gold_market_metrics}}
