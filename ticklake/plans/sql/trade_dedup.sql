SELECT trade_id, symbol, price, quantity, trade_timestamp,
    count(*) OVER copies AS copy_count, count(DISTINCT symbol) OVER copies AS symbol_count
FROM {{checked_trades}}
WHERE rejection_code IS NULL
WINDOW copies AS (PARTITION BY trade_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY trade_id
    ORDER BY ingestion_timestamp DESC, kafka_partition DESC, kafka_offset DESC)
