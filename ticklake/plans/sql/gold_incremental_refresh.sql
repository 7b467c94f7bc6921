WITH accepted AS {{accepted_trades}},
trades AS {{silver_trades_upsert}},
touched AS (
    SELECT symbol, date_trunc('minute', epoch_ms(trade_timestamp)) AS trade_dt FROM accepted
    UNION
    SELECT symbol, date_trunc('minute', epoch_ms(trade_timestamp))
    FROM silver_trades SEMI JOIN accepted USING (symbol, trade_id)
)
SELECT symbol, trade_dt,
    CASE WHEN earlier.trade_count IS NULL THEN 'inserted'
         WHEN rebuilt.trade_count IS NULL THEN 'deleted' ELSE 'recomputed' END AS change_kind,
    rebuilt.* EXCLUDE (symbol, trade_dt)
FROM touched
LEFT JOIN {{gold_ohlcv_1m}} earlier USING (symbol, trade_dt)
LEFT JOIN {{minute_candles}} rebuilt USING (symbol, trade_dt)
