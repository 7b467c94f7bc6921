WITH minutes AS (
    SELECT *, trade_dt::DATE AS day,
        ln(close / lag(close) OVER (PARTITION BY symbol, trade_dt::DATE ORDER BY trade_dt)) AS step
    FROM {{gold_ohlcv_1m}}
), days AS (
    SELECT symbol, day, last(close ORDER BY trade_dt) AS close, sum(volume) AS volume,
        stddev_samp(step) AS volatility
    FROM minutes
    GROUP BY ALL
), rates AS (
    SELECT exchange_date::DATE AS day, usd_brl FROM {{rate_spans}}
), measures AS (
    SELECT today.symbol, avg_spread, rate.usd_brl / nullif(old_rate.usd_brl, 0) - 1 AS rate_change,
        unnest(['return', 'volume', 'volatility']) AS measure,
        unnest([today.close / yesterday.close - 1, today.volume, today.volatility]) AS x
    FROM days today
    LEFT JOIN days yesterday ON yesterday.symbol = today.symbol AND yesterday.day = today.day - 1
    LEFT JOIN {{gold_market_metrics}} metrics
        ON metrics.symbol = today.symbol AND partition_date::DATE = today.day
    ASOF LEFT JOIN rates rate ON today.day >= rate.day
    ASOF LEFT JOIN rates old_rate ON today.day > old_rate.day
), pairs AS (
    SELECT *, unnest(['spread', 'rate_change']) AS driver, unnest([avg_spread, rate_change]) AS y
    FROM measures
)
SELECT symbol, measure, driver, count(x + y) AS day_count,
    CASE WHEN count(x + y) >= 3
          AND count(DISTINCT x::FLOAT) FILTER (y IS NOT NULL) > 1
          AND count(DISTINCT y::FLOAT) FILTER (x IS NOT NULL) > 1 THEN corr(x, y) END AS correlation
FROM pairs
GROUP BY symbol, measure, driver
