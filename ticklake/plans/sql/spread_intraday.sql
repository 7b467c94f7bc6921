SELECT symbol, partition_date, partition_hour,
    avg(spread) AS avg_spread, max(spread) AS max_spread, min(spread) AS min_spread,
    avg(best_bid_price) AS avg_bid_price, avg(best_ask_price) AS avg_ask_price,
    count(*) AS ticker_count
FROM silver_book_ticker
GROUP BY ALL
