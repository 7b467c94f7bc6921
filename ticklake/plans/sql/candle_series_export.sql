SELECT row_number() OVER (ORDER BY symbol, trade_dt) AS series_position, * FROM {{gold_ohlcv_1m}}
