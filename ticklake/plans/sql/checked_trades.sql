-- Every bronze trade, typed, with the first rule that it breaks.
SELECT raw_json, bronze_symbol, symbol, partition_date, partition_hour,
    ingestion_timestamp, kafka_partition, kafka_offset,
    member['t'].whole AS trade_id, member['p'].amount AS price, member['q'].amount AS quantity,
    if(member['T'].kind IS NULL, ingestion_timestamp, member['T'].whole) AS trade_timestamp,
    (member['m'].text = 'true'
        OR member['m'].kind <> 'VARCHAR' AND member['m'].amount <> 0) IS TRUE AS is_buyer_maker,
    CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'PARSING_ERROR: not a JSON object'
         WHEN NOT is_readable THEN 'PARSING_ERROR: s'
         WHEN trade_id IS NULL THEN 'PARSING_ERROR: t'
         WHEN price IS NULL THEN 'PARSING_ERROR: p'
         WHEN quantity IS NULL THEN 'PARSING_ERROR: q'
         WHEN (trade_timestamp < 253402300800000) IS NOT TRUE THEN 'PARSING_ERROR: T'
         WHEN price <= 0 THEN 'INVALID_PRICE_NON_POSITIVE'
         WHEN quantity <= 0 THEN 'INVALID_QUANTITY_NON_POSITIVE'
         WHEN trade_timestamp <= 0 THEN 'INVALID_TIMESTAMP_NON_POSITIVE' END AS rejection_reason,
    split_part(rejection_reason, ':', 1) AS rejection_code
FROM {{bronze_members}}
WHERE source_table = 'bronze_trades'
