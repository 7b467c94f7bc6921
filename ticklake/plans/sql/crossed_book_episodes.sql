WITH flagged AS (
    SELECT DISTINCT *, best_ask_price > 0 AND best_bid_price > best_ask_price AS is_crossed
    FROM silver_book_ticker
), chained AS (
    SELECT *, count(*) FILTER (NOT is_crossed) OVER in_order AS run,
        lead(quote_timestamp) OVER in_order AS ended
    FROM flagged
    WINDOW in_order AS (PARTITION BY symbol ORDER BY quote_timestamp, update_id)
)
SELECT symbol, min(quote_timestamp) AS start_timestamp,
    first(update_id ORDER BY quote_timestamp, update_id) AS first_update_id,
    count(*) AS quote_count, min(spread) AS worst_spread,
    last(ended ORDER BY quote_timestamp, update_id) AS end_timestamp,
    end_timestamp - start_timestamp AS duration_ms
FROM chained
WHERE is_crossed
GROUP BY symbol, run
