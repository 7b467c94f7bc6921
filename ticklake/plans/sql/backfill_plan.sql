WITH traded AS (
    SELECT DISTINCT symbol, trade_timestamp // 60000 AS minute FROM silver_trades
), span AS (
    SELECT symbol, min(minute) AS origin,
        unnest(generate_series(min(minute), max(minute))) AS minute
    FROM traded
    GROUP BY symbol
)
SELECT symbol, (minute - origin) // 1000 + 1 AS page_number, min(minute) * 60000 AS start_time,
    max(minute) * 60000 AS end_time, count(*) AS missing_minutes
FROM span ANTI JOIN traded USING (symbol, minute)
GROUP BY ALL
