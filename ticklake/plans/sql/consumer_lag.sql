WITH marked AS (
    SELECT *, (kafka_offset < committed_offset) IS NOT TRUE AS is_pending
    FROM log_records LEFT JOIN {{committed_positions}} USING (topic, kafka_partition)
)
SELECT topic, kafka_partition, max(kafka_offset) + 1 AS end_offset, committed_offset,
    count(*) FILTER (is_pending) AS lag_records,
    coalesce(sum(octet_length(record_value)) FILTER (is_pending), 0)::BIGINT AS lag_bytes,
    min(log_timestamp) FILTER (is_pending) AS oldest_pending_timestamp
FROM marked
GROUP BY topic, kafka_partition, committed_offset
