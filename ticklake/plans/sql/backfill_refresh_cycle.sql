WITH merged AS {{silver_trades_upsert}}
SELECT * FROM (WITH silver_trades AS (SELECT * FROM merged) SELECT * FROM {{kline_backfill}})
