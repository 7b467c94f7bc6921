WITH letters AS {{dead_letters}}
SELECT * FROM (
    WITH log_records AS (
        SELECT original_topic AS topic, kafka_partition, kafka_offset,
            failed_timestamp AS log_timestamp, encode(original_message) AS record_value
        FROM letters
    )
    SELECT topic AS original_topic, kafka_partition, kafka_offset, destination,
        CASE WHEN error IS NULL THEN raw_json END AS raw_json,
        symbol, partition_date, partition_hour
    FROM {{routed_records}}
)
