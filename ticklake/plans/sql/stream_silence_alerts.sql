SELECT symbol, quote_timestamp AS silent_since,
    lead(quote_timestamp) OVER (PARTITION BY symbol ORDER BY quote_timestamp) AS resumed_at,
    coalesce(resumed_at, max(quote_timestamp) OVER ()) - quote_timestamp AS silent_ms
FROM (SELECT DISTINCT symbol, quote_timestamp FROM silver_book_ticker)
QUALIFY silent_ms > 1800000
