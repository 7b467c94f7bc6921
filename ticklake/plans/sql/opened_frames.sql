-- Every feed frame with its stream, its payload, and its topic or the reason to drop it.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(frame_text) THEN frame_text::JSON END AS doc FROM feed_frames
), opened AS (
    SELECT *,
        CASE WHEN json_type(doc, '$.stream') = 'VARCHAR' THEN doc ->> '$.stream' END AS stream_name,
        CASE WHEN len(json_keys(doc, '$.data')) > 0 THEN doc -> '$.data' END AS payload
    FROM parsed
)
SELECT *,
    CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
         WHEN coalesce(stream_name, '') = '' THEN 'no_stream'
         WHEN payload IS NULL THEN 'no_data'
         WHEN NOT regexp_matches(stream_name, '@trade|@bookTicker') THEN 'other_stream'
         WHEN json_type(payload, '$.s') <> 'VARCHAR' THEN 'bad_symbol'
         WHEN contains(stream_name, '@trade') THEN 'market.trades'
         ELSE 'market.book_ticker' END AS outcome
FROM opened
