SELECT topic, kafka_partition, kafka_offset, destination AS bronze_table, raw_json, symbol,
    partition_date, partition_hour, log_timestamp AS ingestion_timestamp
FROM {{routed_records}}
WHERE error IS NULL
