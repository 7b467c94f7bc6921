SELECT symbol, trade_id, trade_date, row_number() OVER so_far AS trade_number,
    sum(quantity) OVER so_far AS running_volume,
    sum(price * quantity) OVER so_far / running_volume AS running_vwap
FROM silver_trades
WINDOW so_far AS (PARTITION BY symbol, trade_date ORDER BY trade_timestamp, trade_id)
