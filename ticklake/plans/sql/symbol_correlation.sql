WITH traded AS (
    SELECT symbol, trade_dt, close FROM {{candle_resample}} WHERE candle_interval = '1h'
), clock AS (
    SELECT symbol, unnest(generate_series(min(trade_dt), max(trade_dt), INTERVAL 1 HOUR)) AS hour
    FROM traded
    GROUP BY symbol
), changes AS (
    SELECT clock.symbol, hour,
        ln(close / lag(close) OVER (PARTITION BY clock.symbol ORDER BY hour)) AS change
    FROM clock ASOF JOIN traded ON clock.symbol = traded.symbol AND hour >= trade_dt
    QUALIFY change IS NOT NULL
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS hour_count,
    CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change)
         THEN corr(a.change, b.change) END AS correlation
FROM changes a JOIN changes b ON a.hour = b.hour AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol
HAVING count(*) >= 24
