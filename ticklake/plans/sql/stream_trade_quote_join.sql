SELECT trade.symbol, trade_id, price, count(*) AS quote_count,
    min(best_bid_price) AS lowest_bid, max(best_ask_price) AS highest_ask,
    price < lowest_bid OR price > highest_ask AS is_outside
FROM silver_trades trade
JOIN (SELECT *, quote_timestamp // 1000 + unnest([0, 1]) AS second FROM silver_book_ticker) book
    ON trade.symbol = book.symbol AND trade_timestamp // 1000 = second
WHERE trade_timestamp - quote_timestamp BETWEEN 0 AND 1000
  AND best_bid_price <> 0 AND best_ask_price <> 0
GROUP BY trade.symbol, trade_id, price
