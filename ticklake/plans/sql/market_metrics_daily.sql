WITH quotes AS {{silver_quotes_load}}
SELECT * FROM {{daily_metrics}}
