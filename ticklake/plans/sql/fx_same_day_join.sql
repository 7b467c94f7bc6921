SELECT symbol, trade_id, trade_date, price, usd_brl, price * usd_brl AS price_brl
FROM {{current_trades}}
LEFT JOIN {{rate_spans}} ON exchange_date = trade_date
