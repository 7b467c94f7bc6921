WITH neighboured AS (
    SELECT *,
        lag(usd_brl IGNORE NULLS) OVER everything AS earlier,
        lead(usd_brl IGNORE NULLS) OVER everything AS later
    FROM silver_trades
    WINDOW everything AS (ORDER BY trade_timestamp, symbol, trade_id)
)
SELECT symbol, trade_id, trade_timestamp, coalesce(earlier, later) AS filled_rate,
    CASE WHEN earlier IS NOT NULL THEN 'forward'
         WHEN later IS NOT NULL THEN 'backward' ELSE 'none' END AS fill_kind,
    price * filled_rate AS filled_price_brl
FROM neighboured
WHERE usd_brl IS NULL
