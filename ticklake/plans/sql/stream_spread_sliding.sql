SELECT symbol, epoch_ms((quote_timestamp // 60000 - back) * 60000) AS window_start,
    avg(spread) AS avg_spread, max(spread) AS max_spread, min(spread) AS min_spread,
    count(*) AS ticker_count
FROM (SELECT *, unnest(range(5)) AS back FROM silver_book_ticker)
GROUP BY ALL
