WITH accepted AS {{accepted_trades}}
SELECT * FROM silver_trades ANTI JOIN accepted USING (symbol, trade_id)
UNION ALL
SELECT * FROM accepted
