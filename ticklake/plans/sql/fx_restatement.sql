SELECT symbol, trade_id, trade_date,
    stored.usd_brl AS old_usd_brl, stored.exchange_date AS old_exchange_date,
    rate.usd_brl, rate.exchange_date, price * rate.usd_brl AS price_brl
FROM silver_trades stored
JOIN {{rate_spans}} rate ON from_date <= trade_date AND trade_date < until_date
WHERE stored.price_brl IS NULL
   OR stored.usd_brl IS DISTINCT FROM rate.usd_brl
   OR stored.exchange_date IS DISTINCT FROM rate.exchange_date
