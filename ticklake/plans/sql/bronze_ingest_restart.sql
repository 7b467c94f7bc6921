SELECT topic, kafka_partition, destination, count(*) AS record_count,
    count(DISTINCT kafka_offset) AS offset_count,
    min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset
FROM {{routed_records}}
GROUP BY ALL
