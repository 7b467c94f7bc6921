WITH days AS (
    SELECT symbol, trade_date, last(price ORDER BY trade_timestamp, trade_id) AS close
    FROM silver_trades
    GROUP BY ALL
), rated AS (
    SELECT days.*, coalesce(usd_brl, 5.5) AS usd_brl
    FROM days LEFT JOIN {{rate_spans}} ON from_date <= trade_date AND trade_date < until_date
)
SELECT *, lag(trade_date) OVER dates AS previous_date,
    ln(close / lag(close) OVER dates) AS return_usd,
    CASE WHEN usd_brl > 0 AND lag(usd_brl) OVER dates > 0
         THEN ln(usd_brl / lag(usd_brl) OVER dates) END AS return_fx,
    return_usd + return_fx AS return_brl
FROM rated
WINDOW dates AS (PARTITION BY symbol ORDER BY trade_date)
