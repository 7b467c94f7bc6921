WITH chained AS (
    SELECT *, lag(trade_id) OVER ids AS before_id, lag(trade_timestamp) OVER ids AS before_timestamp
    FROM silver_trades
    WINDOW ids AS (PARTITION BY symbol ORDER BY trade_id)
)
SELECT symbol, before_id + 1 AS first_missing_id, trade_id - 1 AS last_missing_id,
    trade_id - 1 - before_id AS missing_count, before_timestamp, trade_timestamp AS after_timestamp
FROM chained
WHERE before_id + 1 < trade_id
