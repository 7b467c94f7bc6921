WITH chained AS (
    SELECT *, lead(quote_timestamp) OVER (
        PARTITION BY symbol ORDER BY quote_timestamp, update_id) AS ended
    FROM silver_book_ticker
), days AS (
    SELECT *, unnest(generate_series(quote_timestamp // 86400000 * 86400000, ended, 86400000)) AS day
    FROM chained
    WHERE best_bid_price > 0 AND best_ask_price >= best_bid_price
), timed AS (
    SELECT *, least(ended, day + 86400000) - greatest(quote_timestamp, day) AS stood FROM days
)
SELECT symbol, strftime(epoch_ms(day), '%Y-%m-%d') AS quote_date, sum(stood)::BIGINT AS covered_ms,
    sum(stood * spread) / sum(stood) AS weighted_spread
FROM timed
WHERE stood > 0
GROUP BY ALL
