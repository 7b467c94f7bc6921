WITH trades AS (
    SELECT *, NULL::DOUBLE AS price_brl
    FROM {{checked_trades}}
    WHERE rejection_code IS NULL
      AND trade_timestamp BETWEEN ingestion_timestamp - 120000 AND ingestion_timestamp
    QUALIFY 1 = row_number() OVER (
        PARTITION BY symbol, trade_id, trade_timestamp
        ORDER BY ingestion_timestamp, kafka_partition, kafka_offset)
)
SELECT symbol, trade_dt, open, high, low, close, volume, trade_count
FROM {{minute_candles}}
WHERE epoch_ms(trade_dt) + 60000 + 120000 <= (SELECT max(trade_timestamp) FROM trades)
