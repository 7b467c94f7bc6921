WITH marked AS (
    SELECT *,
        CASE WHEN quote_age_ms <= 60000 AND best_bid_price > 0 AND best_ask_price >= best_bid_price
             THEN (best_bid_price + best_ask_price) / 2 END AS mid
    FROM {{quoted_trades}}
)
SELECT symbol, trade_date, count(*) AS trade_count, count(mid) AS matched_count,
    sum(quantity * 20000 * abs(price - mid) / mid) / sum(quantity) FILTER (mid IS NOT NULL)
        AS effective_spread_bps,
    sum(quantity * 10000 * spread / mid) / sum(quantity) FILTER (mid IS NOT NULL)
        AS quoted_spread_bps
FROM marked
GROUP BY ALL
