WITH built AS {{gold_ohlcv_1m}},
missing AS (
    SELECT *, strftime(trade_dt, '%Y-%m-%d') AS day
    FROM {{final_klines}} ANTI JOIN built USING (symbol, trade_dt)
    WHERE trade_count > 0
), rated AS (
    SELECT missing.*, coalesce(usd_brl, 5.5) AS rate
    FROM missing LEFT JOIN {{rate_spans}} ON from_date <= day AND day < until_date
)
SELECT *, 'trades' AS origin FROM built
UNION ALL
SELECT symbol, trade_dt, open, high, low, close, volume,
    open * rate, high * rate, low * rate, close * rate, trade_count, 'kline'
FROM rated
