SELECT topic, kafka_partition, kafka_offset, destination, symbol, partition_date, partition_hour
FROM {{routed_records}}
