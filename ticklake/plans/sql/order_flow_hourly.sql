WITH ticks AS (
    SELECT symbol, trade_timestamp AS instant, quantity, is_buyer_maker FROM silver_trades
    UNION ALL BY NAME
    SELECT symbol, quote_timestamp AS instant,
        CASE WHEN best_bid_qty > 0 AND best_ask_qty > 0
             THEN best_bid_qty / (best_bid_qty + best_ask_qty) END AS bid_part
    FROM silver_book_ticker
)
SELECT symbol, date_trunc('hour', epoch_ms(instant)) AS hour_start,
    coalesce(sum(quantity) FILTER (NOT is_buyer_maker), 0) AS buy_volume,
    coalesce(sum(quantity) FILTER (is_buyer_maker), 0) AS sell_volume,
    buy_volume / sum(quantity) AS buy_share,
    count(bid_part) AS quote_count, avg(bid_part) AS bid_share
FROM ticks
GROUP BY symbol, hour_start
