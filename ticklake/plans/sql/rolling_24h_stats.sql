SELECT symbol, date_trunc('minute', epoch_ms(trade_timestamp)) AS trade_dt,
    max(price) OVER past AS high_24h, min(price) OVER past AS low_24h,
    sum(quantity) OVER past AS volume_24h, count(*) OVER past AS trades_24h,
    sum(price * quantity) OVER past / volume_24h AS vwap_24h
FROM silver_trades
WINDOW past AS (
    PARTITION BY symbol ORDER BY trade_timestamp // 60000
    RANGE BETWEEN 1439 PRECEDING AND CURRENT ROW)
QUALIFY trade_id = min(trade_id) OVER (PARTITION BY symbol, trade_timestamp // 60000)
