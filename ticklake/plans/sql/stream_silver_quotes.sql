SELECT * FROM {{silver_quotes_load}}
