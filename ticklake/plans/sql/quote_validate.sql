SELECT ingestion_timestamp, kafka_partition, kafka_offset, rejection_code, update_id, symbol,
    best_bid_price, best_bid_qty, best_ask_price, best_ask_qty, spread, partition_date,
    partition_hour, quote_timestamp
FROM {{checked_quotes}}
WHERE rejection_code IS NULL
UNION ALL BY NAME
SELECT ingestion_timestamp, kafka_partition, kafka_offset, rejection_code
FROM {{checked_quotes}}
WHERE rejection_code IS NOT NULL
