SELECT * FROM {{ohlcv_1m}}
