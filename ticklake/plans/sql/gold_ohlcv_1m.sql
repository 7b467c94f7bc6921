WITH trades AS (SELECT * FROM silver_trades)
SELECT * FROM {{minute_candles}}
