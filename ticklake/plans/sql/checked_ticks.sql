-- Bronze trades and quotes together, each with its key, time and rejection code.
SELECT 'bronze_trades' AS source_table, bronze_symbol, partition_date, symbol, trade_id AS id,
    trade_timestamp AS tick_time, ingestion_timestamp, kafka_partition, kafka_offset, rejection_code
FROM {{checked_trades}}
UNION ALL
SELECT 'bronze_book_ticker', bronze_symbol, partition_date, symbol, update_id,
    quote_timestamp, ingestion_timestamp, kafka_partition, kafka_offset, rejection_code
FROM {{checked_quotes}}
