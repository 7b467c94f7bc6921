WITH in_outage AS {{silver_trades_rate_outage}},
merged AS (
    SELECT * FROM {{silver_trades_upsert}} WHERE EXISTS {{rate_spans}}
    UNION ALL
    SELECT * FROM in_outage WHERE NOT EXISTS {{rate_spans}}
), before AS (
    WITH trades AS (SELECT * FROM in_outage)
    SELECT symbol, trade_dt, volume AS outage_volume, close_brl AS outage_close_brl
    FROM {{minute_candles}}
), trades AS {{restated_trades}}
SELECT * FROM {{minute_candles}} LEFT JOIN before USING (symbol, trade_dt)
