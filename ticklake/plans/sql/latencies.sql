-- Every bronze row with the time from its event to its ingestion, if its payload tells one.
SELECT source_table, bronze_symbol AS symbol, partition_date, raw_json, ingestion_timestamp,
    ingestion_timestamp - event_time AS latency
FROM {{bronze_members}}
