-- Candles of "trades" with the daily spread of "quotes"; the including statement defines both.
SELECT candle.*, avg_spread, ticker_count
FROM {{minute_candles}} candle
LEFT JOIN {{daily_metrics}} day
    ON day.symbol = candle.symbol AND partition_date = strftime(trade_dt, '%Y-%m-%d')
