-- The complete one-minute klines that were fetched after they closed.
SELECT lower(symbol) AS symbol, epoch_ms(open_time) AS trade_dt, open, high, low, close, volume,
    number_of_trades AS trade_count
FROM {{kline_decode}}
WHERE kline_interval = '1m' AND open_time % 60000 = 0 AND open_time <= fetched_timestamp - 60000
  AND open + high + low + close + volume + number_of_trades IS NOT NULL
