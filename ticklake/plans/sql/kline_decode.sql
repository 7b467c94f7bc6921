WITH listed AS (
    SELECT upper(symbol) AS symbol, kline_interval, page_id, fetched_timestamp,
        unnest(arrays) AS candle, generate_subscripts(arrays, 1) AS place
    FROM {{checked_pages}}
    WHERE problem IS NULL
), numbered AS (
    SELECT *,
        list_transform(candle ->> '$[*]', lambda it:
            CASE WHEN isfinite(try_cast(it AS DOUBLE)) THEN try_cast(it AS DOUBLE) END) AS amount,
        list_transform(amount, lambda it:
            CASE WHEN it = floor(it) THEN try_cast(it AS BIGINT) END) AS whole
    FROM listed
)
SELECT symbol, kline_interval, whole[1] AS open_time, amount[2] AS open, amount[3] AS high,
    amount[4] AS low, amount[5] AS close, amount[6] AS volume, whole[7] AS close_time,
    amount[8] AS quote_asset_volume, whole[9] AS number_of_trades,
    amount[10] AS taker_buy_base_asset_volume, amount[11] AS taker_buy_quote_asset_volume,
    page_id, fetched_timestamp
FROM numbered
WHERE whole[1] IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY symbol, kline_interval, whole[1]
    ORDER BY fetched_timestamp DESC, page_id DESC, place DESC)
