SELECT symbol, count(*) AS trade_count, sum(quantity) AS volume,
    sum(price * quantity) AS notional_usd, sum(price_brl * quantity) AS notional_brl,
    count(*) - count(price_brl) AS unconverted_count,
    notional_usd / (SELECT sum(price * quantity) FROM silver_trades) AS market_share
FROM silver_trades
GROUP BY symbol
