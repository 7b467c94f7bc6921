WITH last_trades AS (
    SELECT DISTINCT ON (symbol) symbol, trade_id, trade_timestamp, price, price_brl
    FROM silver_trades
    ORDER BY trade_timestamp DESC, trade_id DESC
), last_quotes AS (
    SELECT DISTINCT ON (symbol) symbol, update_id, quote_timestamp, best_bid_price, best_ask_price
    FROM silver_book_ticker
    ORDER BY quote_timestamp DESC, update_id DESC
)
SELECT * FROM last_trades FULL JOIN last_quotes USING (symbol)
