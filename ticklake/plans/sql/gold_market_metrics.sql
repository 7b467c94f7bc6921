WITH quotes AS (SELECT * FROM silver_book_ticker)
SELECT * FROM {{daily_metrics}}
