-- The new trades that a merge takes: all but those that would undo an official conversion.
SELECT fresh.*
FROM {{silver_trades_load}} fresh
LEFT JOIN silver_trades stored USING (symbol, trade_id)
WHERE fresh.exchange_date IS NOT NULL OR stored.exchange_date IS NULL
