SELECT routed.*
FROM {{record_routing}} routed
LEFT JOIN {{committed_positions}} USING (topic, kafka_partition)
WHERE committed_offset IS NULL OR kafka_offset >= committed_offset
