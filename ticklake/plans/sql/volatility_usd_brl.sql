WITH chained AS (
    SELECT *, lag(close) OVER minutes AS earlier, lag(close_brl) OVER minutes AS earlier_brl
    FROM {{gold_ohlcv_1m}}
    WINDOW minutes AS (PARTITION BY symbol ORDER BY trade_dt)
), changes AS (
    SELECT *, ln(close / earlier) AS usd,
        CASE WHEN close_brl > 0 AND earlier_brl > 0 THEN ln(close_brl / earlier_brl) END AS brl
    FROM chained
)
SELECT symbol, strftime(date_trunc('week', trade_dt), '%Y-%m-%d') AS week_start,
    count(usd) AS usd_return_count, count(brl) AS brl_return_count,
    stddev_samp(usd) AS volatility_usd, stddev_samp(brl) AS volatility_brl
FROM changes
GROUP BY ALL
