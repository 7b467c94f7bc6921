-- The offset of the latest commit in each log partition.
SELECT topic, kafka_partition,
    last(committed_offset ORDER BY commit_timestamp, commit_id) AS committed_offset
FROM offset_commits
GROUP BY ALL
