SELECT trades.*, coalesce(rate.usd_brl, 5.5) AS usd_brl,
    price * coalesce(rate.usd_brl, 5.5) AS price_brl, exchange_date
FROM {{current_trades}} trades
LEFT JOIN {{rate_spans}} rate ON from_date <= trade_date AND trade_date < until_date
