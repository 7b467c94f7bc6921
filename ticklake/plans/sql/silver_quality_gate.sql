WITH counted AS (
    SELECT 'silver_trades' AS source_table, count(*) AS rows_checked,
        unnest(['duplicate', 'bad_value', 'missing_rate', 'default_rate']) AS check_name,
        unnest([
            count(*) - count(DISTINCT (symbol, trade_id)),
            count(*) FILTER (price <= 0 OR quantity <= 0),
            count(*) FILTER (usd_brl IS NULL OR price_brl IS NULL),
            count(*) FILTER (usd_brl IS NOT NULL AND exchange_date IS NULL)
        ]) AS violations
    FROM silver_trades
    UNION ALL
    SELECT 'silver_book_ticker', count(*),
        unnest(['duplicate', 'bad_value', 'negative_size', 'empty_side', 'crossed_book']),
        unnest([
            count(*) - count(DISTINCT (symbol, update_id)),
            count(*) FILTER (best_bid_price < 0 OR best_ask_price < 0),
            count(*) FILTER (best_bid_qty < 0 OR best_ask_qty < 0),
            count(*) FILTER (best_bid_price = 0 OR best_ask_price = 0),
            count(*) FILTER (best_ask_price > 0 AND best_bid_price > best_ask_price)
        ])
    FROM silver_book_ticker
)
SELECT source_table, check_name, rows_checked, violations, violations = 0 AS passed FROM counted
