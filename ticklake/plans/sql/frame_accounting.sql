SELECT date_trunc('hour', epoch_ms(received_timestamp)) AS hour_start, outcome,
    count(*) AS frame_count, sum(strlen(frame_text))::BIGINT AS byte_count
FROM {{opened_frames}}
GROUP BY ALL
