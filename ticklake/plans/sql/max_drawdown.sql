WITH closes AS (
    SELECT symbol, trade_dt, unnest(['usd', 'brl']) AS currency, unnest([close, close_brl]) AS price
    FROM {{gold_ohlcv_1m}}
), peaked AS (
    SELECT *, max(price) OVER (PARTITION BY symbol, currency ORDER BY trade_dt) AS peak
    FROM closes
    WHERE price > 0
)
SELECT symbol, currency, 1 - price / peak AS max_drawdown,
    min(trade_dt) OVER (PARTITION BY symbol, currency, peak) AS peak_dt, trade_dt AS trough_dt
FROM peaked
QUALIFY 1 = row_number() OVER (PARTITION BY symbol, currency ORDER BY max_drawdown DESC, trade_dt)
