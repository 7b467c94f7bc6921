WITH traded AS (
    SELECT * FROM {{candle_resample}} WHERE candle_interval = '15m'
), clock AS (
    SELECT symbol,
        unnest(generate_series(min(trade_dt), max(trade_dt), INTERVAL 15 MINUTE)) AS bucket
    FROM traded
    GROUP BY symbol
), carried AS (
    SELECT traded.*, bucket, bucket > trade_dt AS is_filled
    FROM clock ASOF JOIN traded ON clock.symbol = traded.symbol AND bucket >= trade_dt
)
SELECT symbol, bucket AS trade_dt, if(is_filled, close, open) AS open,
    if(is_filled, close, high) AS high, if(is_filled, close, low) AS low, close,
    if(is_filled, 0, volume) AS volume, if(is_filled, 0, trade_count) AS trade_count, is_filled
FROM carried
