SELECT symbol, trade_id, trade_date, price, usd_brl, exchange_date, price_brl
FROM {{silver_trades_load}}
