WITH traded AS (
    SELECT symbol, trade_timestamp // 3600000 AS hour,
        ln(sum(price * quantity)) AS v, ln(max(price) / min(price)) AS r
    FROM silver_trades
    GROUP BY ALL
), quoted AS (
    SELECT symbol, quote_timestamp // 3600000 AS hour,
        avg(20000 * spread / (best_bid_price + best_ask_price)) AS y
    FROM silver_book_ticker
    WHERE best_bid_price > 0 AND best_ask_price >= best_bid_price
    GROUP BY ALL
), standardised AS (
    SELECT symbol, count(*) AS hour_count, avg(y) AS mean_y, avg(v) AS mean_v, avg(r) AS mean_r,
        stddev_pop(y) / stddev_pop(v) AS scale_v, stddev_pop(y) / stddev_pop(r) AS scale_r,
        corr(y, v) AS yv, corr(y, r) AS yr, corr(v, r) AS vr,
        CASE WHEN count(DISTINCT y::FLOAT) > 1 AND count(DISTINCT v::FLOAT) > 1
              AND count(DISTINCT r::FLOAT) > 1 AND 1 - vr ^ 2 > 1e-12 THEN 1 - vr ^ 2 END AS free,
        (yv - yr * vr) / free AS beta_v, (yr - yv * vr) / free AS beta_r
    FROM traded JOIN quoted USING (symbol, hour)
    GROUP BY symbol
    HAVING count(*) >= 10
)
SELECT symbol, hour_count,
    mean_y - beta_v * scale_v * mean_v - beta_r * scale_r * mean_r AS intercept,
    beta_v * scale_v AS volume_coef, beta_r * scale_r AS range_coef,
    beta_v * yv + beta_r * yr AS r_squared
FROM standardised
