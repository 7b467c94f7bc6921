SELECT candle_interval, symbol, epoch_ms(trade_timestamp // width * width) AS trade_dt,
    first(price ORDER BY trade_timestamp, trade_id) AS open,
    max(price) AS high, min(price) AS low,
    last(price ORDER BY trade_timestamp, trade_id) AS close,
    sum(quantity) AS volume,
    first(price_brl ORDER BY trade_timestamp, trade_id) AS open_brl,
    max(price_brl) AS high_brl, min(price_brl) AS low_brl,
    last(price_brl ORDER BY trade_timestamp, trade_id) AS close_brl,
    count(*) AS trade_count
FROM (
    SELECT *, unnest(['15m', '1h', '1d']) AS candle_interval,
        unnest([900000, 3600000, 86400000]) AS width
    FROM silver_trades
)
GROUP BY ALL
