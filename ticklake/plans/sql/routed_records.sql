-- Every log record with the bronze table and partition that it lands in, or its error.
WITH decoded AS (
    SELECT *, try(decode(record_value)) AS raw_json FROM log_records
), parsed AS (
    SELECT *, CASE WHEN json_valid(raw_json) THEN raw_json::JSON END AS doc,
        ['null', '0', '0.0', '-0.0', 'false', '""', '[]', '{}'] AS unset
    FROM decoded
), timed AS (
    SELECT *,
        CASE WHEN NOT list_contains(unset, (doc -> '$.E')::VARCHAR)
                 THEN try_cast((doc -> '$.E')::VARCHAR AS DOUBLE)
             WHEN NOT list_contains(unset, (doc -> '$.T')::VARCHAR)
                 THEN try_cast((doc -> '$.T')::VARCHAR AS DOUBLE)
             ELSE log_timestamp END AS event_time
    FROM parsed
), marked AS (
    SELECT *,
        CASE WHEN record_value IS NULL THEN 'the record has no value'
             WHEN raw_json IS NULL THEN 'the value is not valid UTF-8'
             WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'the value is not a JSON object'
             WHEN json_type(doc, '$.s') <> 'VARCHAR' THEN 'the symbol is not a string'
             WHEN (event_time >= -62135596800000 AND event_time < 253402300800000) IS NOT TRUE
                 THEN 'the event time is not a number within the years 1 to 9999' END AS error,
        CASE WHEN error IS NULL THEN epoch_ms(floor(event_time)::BIGINT) END AS event_at
    FROM timed
)
SELECT *,
    CASE WHEN error IS NOT NULL THEN 'dead_letter'
         WHEN contains(topic, 'trades') THEN 'trades'
         WHEN contains(topic, 'book_ticker') THEN 'book_ticker'
         ELSE 'unknown' END AS destination,
    CASE WHEN error IS NULL THEN coalesce(nullif(lower(doc ->> '$.s'), ''), 'unknown') END AS symbol,
    strftime(event_at, '%Y-%m-%d') AS partition_date,
    strftime(event_at, '%H') AS partition_hour
FROM marked
