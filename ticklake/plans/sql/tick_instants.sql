-- The distinct instants of all silver trades and quotes.
SELECT trade_timestamp AS instant FROM silver_trades
UNION
SELECT quote_timestamp FROM silver_book_ticker
