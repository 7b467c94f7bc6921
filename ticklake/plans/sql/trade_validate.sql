SELECT ingestion_timestamp, kafka_partition, kafka_offset, rejection_code, trade_id, symbol, price,
    quantity, trade_timestamp, is_buyer_maker, partition_date, partition_hour
FROM {{checked_trades}}
WHERE rejection_code IS NULL
UNION ALL BY NAME
SELECT ingestion_timestamp, kafka_partition, kafka_offset, rejection_code
FROM {{checked_trades}}
WHERE rejection_code IS NOT NULL
