SELECT frame_id, split_part(stream_name, '@', 1) AS symbol, stream_name, received_timestamp
FROM {{opened_frames}}
WHERE payload IS NOT NULL
  AND regexp_full_match(stream_name, '(zarkousdt|quelmusdt|vintrusdt)@(trade|bookTicker)')
