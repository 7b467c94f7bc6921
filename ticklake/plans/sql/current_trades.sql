-- The last valid bronze row of each trade.
SELECT trade_id, symbol, price, quantity, trade_timestamp, is_buyer_maker, partition_date,
    partition_hour, strftime(epoch_ms(trade_timestamp), '%Y-%m-%d') AS trade_date
FROM {{checked_trades}}
WHERE rejection_code IS NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY symbol, trade_id
    ORDER BY ingestion_timestamp DESC, kafka_partition DESC, kafka_offset DESC)
