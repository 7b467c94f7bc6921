WITH sided AS (
    SELECT *, symbol AS name, trade_date AS day, if(is_buyer_maker, 'sell', 'buy') AS side
    FROM silver_trades
)
SELECT coalesce(name, 'ALL') AS symbol, coalesce(day, 'ALL') AS trade_date,
    coalesce(side, 'ALL') AS taker_side, count(*) AS trade_count,
    sum(price * quantity) AS notional_usd, sum(price_brl * quantity) AS notional_brl,
    count(DISTINCT sided.symbol) AS symbol_count
FROM sided
GROUP BY CUBE (name, day, side)
HAVING count(*) > 0
