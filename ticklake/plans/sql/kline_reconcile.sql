SELECT symbol, trade_dt, theirs.trade_count AS kline_trades,
    coalesce(ours.trade_count, 0) AS lake_trades,
    theirs.volume AS kline_volume, coalesce(ours.volume, 0) AS lake_volume,
    CASE WHEN ours.trade_count IS NULL THEN if(theirs.trade_count = 0, 'quiet', 'missing')
         WHEN theirs.trade_count = ours.trade_count
             AND abs(theirs.open - ours.open) <= ours.open / 1e6
             AND abs(theirs.high - ours.high) <= ours.high / 1e6
             AND abs(theirs.low - ours.low) <= ours.low / 1e6
             AND abs(theirs.close - ours.close) <= ours.close / 1e6
             AND abs(theirs.volume - ours.volume) <= ours.volume / 1e6 THEN 'match'
         ELSE 'mismatch' END AS verdict
FROM {{final_klines}} theirs
LEFT JOIN {{gold_ohlcv_1m}} ours USING (symbol, trade_dt)
