WITH starts AS (
    SELECT *
    FROM {{checked_trades}}
    WHERE rejection_code IS NULL
    QUALIFY (price, quantity, trade_timestamp, is_buyer_maker) IS DISTINCT FROM
        lag((price, quantity, trade_timestamp, is_buyer_maker)) OVER (
            PARTITION BY symbol, trade_id
            ORDER BY ingestion_timestamp, kafka_partition, kafka_offset)
)
SELECT symbol, trade_id, (row_number() OVER arrivals)::INTEGER AS version_number,
    price, quantity, trade_timestamp, is_buyer_maker,
    ingestion_timestamp AS valid_from, lead(ingestion_timestamp) OVER arrivals AS valid_to
FROM starts
WINDOW arrivals AS (
    PARTITION BY symbol, trade_id ORDER BY ingestion_timestamp, kafka_partition, kafka_offset)
