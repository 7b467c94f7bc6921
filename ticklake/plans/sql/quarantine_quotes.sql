SELECT raw_json, rejection_code, rejection_reason, 'bronze_book_ticker' AS source_table
FROM {{checked_quotes}}
WHERE rejection_code IS NOT NULL
