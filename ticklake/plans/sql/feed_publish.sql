SELECT frame_id, outcome AS topic, coalesce(payload ->> '$.s', 'UNKNOWN') AS record_key,
    payload::VARCHAR AS record_value
FROM {{opened_frames}}
WHERE outcome LIKE 'market.%'
