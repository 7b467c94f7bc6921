WITH trades AS {{silver_trades_load}}
SELECT * FROM {{minute_candles}}
