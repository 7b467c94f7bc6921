SELECT symbol, open_time,
    (row_number() OVER (PARTITION BY symbol ORDER BY open_time))::INTEGER AS candle_number,
    open, high, low, close, volume, number_of_trades
FROM {{kline_decode}}
WHERE kline_interval = '1m' AND open_time >= 1774051200000
QUALIFY candle_number <= 1000
