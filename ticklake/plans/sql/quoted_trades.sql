-- Every silver trade with the quote that stood when it happened.
WITH standing AS (
    SELECT * FROM silver_book_ticker
    QUALIFY 1 = row_number() OVER (PARTITION BY symbol, quote_timestamp ORDER BY update_id DESC)
)
SELECT trade.*, update_id, best_bid_price, best_ask_price, spread,
    trade_timestamp - quote_timestamp AS quote_age_ms
FROM silver_trades trade
ASOF LEFT JOIN standing ON trade.symbol = standing.symbol AND trade_timestamp >= quote_timestamp
