SELECT *
FROM (SELECT *, strftime(trade_dt, '%Y-%m-%d') AS partition_date FROM {{gold_ohlcv_1m}})
LEFT JOIN {{gold_market_metrics}} USING (symbol, partition_date)
