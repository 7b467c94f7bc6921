SELECT symbol, trade_id, trade_timestamp, price, median(price) OVER hours AS median_price,
    price / median_price - 1 AS deviation
FROM silver_trades
WINDOW hours AS (PARTITION BY symbol, trade_timestamp // 3600000)
QUALIFY count(*) OVER hours >= 5 AND abs(deviation) > 0.03
