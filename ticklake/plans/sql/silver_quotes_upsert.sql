WITH fresh AS {{silver_quotes_load}}
SELECT * FROM silver_book_ticker ANTI JOIN fresh USING (symbol, update_id)
UNION ALL
SELECT * FROM fresh
