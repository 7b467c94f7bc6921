WITH minutes AS {{gold_ohlcv_1m}},
latest AS (
    SELECT * FROM minutes QUALIFY trade_dt = max(trade_dt) OVER (PARTITION BY symbol)
)
SELECT latest.symbol, latest.trade_dt, latest.close, latest.close_brl, earlier.trade_dt AS prior_dt,
    latest.close - earlier.close AS change_usd,
    100 * change_usd / nullif(earlier.close, 0) AS change_usd_pct,
    latest.close_brl - earlier.close_brl AS change_brl,
    100 * change_brl / nullif(earlier.close_brl, 0) AS change_brl_pct
FROM latest
ASOF LEFT JOIN minutes earlier
    ON latest.symbol = earlier.symbol AND latest.trade_dt - INTERVAL 24 HOUR >= earlier.trade_dt
