WITH converted AS (
    SELECT * FROM silver_trades WHERE exchange_date IS NOT NULL
), accepted AS (
    SELECT *, 5.5::DOUBLE AS usd_brl, price * 5.5 AS price_brl, NULL::VARCHAR AS exchange_date
    FROM {{current_trades}} ANTI JOIN converted USING (symbol, trade_id)
)
SELECT * FROM silver_trades ANTI JOIN accepted USING (symbol, trade_id)
UNION ALL
SELECT * FROM accepted
