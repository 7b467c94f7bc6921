SELECT raw_json, rejection_code, rejection_reason, 'bronze_trades' AS source_table
FROM {{checked_trades}}
WHERE rejection_code IS NOT NULL
