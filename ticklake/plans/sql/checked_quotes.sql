-- Every bronze quote, typed, with the first rule that it breaks.
SELECT raw_json, bronze_symbol, symbol, partition_date, partition_hour,
    ingestion_timestamp, kafka_partition, kafka_offset,
    if(member['u'].kind IS NULL, 0, member['u'].whole) AS update_id,
    member['b'].amount AS best_bid_price, member['B'].amount AS best_bid_qty,
    member['a'].amount AS best_ask_price, member['A'].amount AS best_ask_qty,
    best_ask_price - best_bid_price AS spread,
    coalesce(event_time, ingestion_timestamp) AS quote_timestamp,
    CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'PARSING_ERROR: not a JSON object'
         WHEN NOT is_readable THEN 'PARSING_ERROR: s'
         WHEN update_id IS NULL THEN 'PARSING_ERROR: u'
         WHEN best_bid_price IS NULL THEN 'PARSING_ERROR: b'
         WHEN best_ask_price IS NULL THEN 'PARSING_ERROR: a'
         WHEN best_bid_price < 0 OR best_ask_price < 0 THEN 'INVALID_BID_ASK_PRICE_NEGATIVE'
         WHEN best_bid_qty IS NULL THEN 'PARSING_ERROR: B'
         WHEN best_ask_qty IS NULL THEN 'PARSING_ERROR: A' END AS rejection_reason,
    split_part(rejection_reason, ':', 1) AS rejection_code
FROM {{bronze_members}}
WHERE source_table = 'bronze_book_ticker'
