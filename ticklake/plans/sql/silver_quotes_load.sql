SELECT update_id, symbol, best_bid_price, best_bid_qty, best_ask_price, best_ask_qty, spread,
    partition_date, partition_hour, quote_timestamp
FROM {{checked_quotes}}
WHERE rejection_code IS NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY symbol, update_id
    ORDER BY ingestion_timestamp DESC, kafka_partition DESC, kafka_offset DESC)
