SELECT * FROM {{silver_trades_load}}
