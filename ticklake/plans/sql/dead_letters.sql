SELECT topic AS original_topic, kafka_partition, kafka_offset,
    decode(record_value, 'ignore') AS original_message, error, log_timestamp AS failed_timestamp
FROM {{routed_records}}
WHERE error IS NOT NULL
