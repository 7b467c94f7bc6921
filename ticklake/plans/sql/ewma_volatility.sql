WITH RECURSIVE changes AS MATERIALIZED (
    SELECT symbol, trade_dt, row_number() OVER minutes AS step,
        ln(close / lag(close) OVER minutes) AS log_return
    FROM {{gold_ohlcv_1m}}
    WINDOW minutes AS (PARTITION BY symbol ORDER BY trade_dt)
), smoothed AS (
    SELECT *, log_return ^ 2 AS level FROM changes WHERE step = 2
    UNION ALL
    SELECT changes.*, 0.94 * level + 0.06 * changes.log_return ^ 2
    FROM smoothed
    JOIN changes ON changes.symbol = smoothed.symbol AND changes.step = smoothed.step + 1
)
SELECT symbol, trade_dt, log_return, sqrt(level) AS volatility FROM smoothed
