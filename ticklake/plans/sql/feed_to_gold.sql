-- Each stage's output takes the name of the table that the next stage reads.
WITH log_records AS (
    SELECT outcome AS topic, 0 AS kafka_partition, frame_id AS kafka_offset,
        received_timestamp AS log_timestamp, encode(payload::VARCHAR) AS record_value
    FROM {{opened_frames}}
    WHERE outcome LIKE 'market.%'
), ingested AS {{bronze_ingest}},
bronze_trades AS (SELECT * FROM ingested WHERE bronze_table = 'trades'),
bronze_book_ticker AS (SELECT * FROM ingested WHERE bronze_table = 'book_ticker'),
trades AS {{silver_trades_load}},
quotes AS {{silver_quotes_load}}
SELECT * FROM {{candles_with_spread}}
