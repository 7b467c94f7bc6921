-- The symbol dimension without its key, which is a hash that only Spark computes.
SELECT symbol, count(trade_timestamp) AS trade_count,
    min(trade_timestamp) AS first_trade_timestamp, max(trade_timestamp) AS last_trade_timestamp,
    count(quote_timestamp) AS quote_count,
    min(quote_timestamp) AS first_quote_timestamp, max(quote_timestamp) AS last_quote_timestamp
FROM (SELECT * FROM silver_trades UNION ALL BY NAME SELECT * FROM silver_book_ticker)
GROUP BY ALL
