WITH ends AS (
    SELECT DISTINCT topic, kafka_partition, log_timestamp,
        1 + max(kafka_offset) OVER (
            PARTITION BY topic, kafka_partition ORDER BY log_timestamp) AS end_offset
    FROM log_records
)
SELECT commit_id, commits.topic, commits.kafka_partition, commit_timestamp, committed_offset,
    end_offset, end_offset - committed_offset AS lag_offsets,
    (committed_offset < lag(committed_offset) OVER (
        PARTITION BY commits.topic, commits.kafka_partition ORDER BY commit_timestamp, commit_id
    )) IS TRUE AS is_rewind
FROM offset_commits commits
ASOF LEFT JOIN ends ON commits.topic = ends.topic
    AND commits.kafka_partition = ends.kafka_partition AND commit_timestamp >= log_timestamp
