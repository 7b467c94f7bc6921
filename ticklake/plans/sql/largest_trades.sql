SELECT symbol, trade_date,
    (row_number() OVER (
        PARTITION BY symbol, trade_date ORDER BY price * quantity DESC, trade_id
    ))::INTEGER AS size_rank,
    trade_id, trade_timestamp, price * quantity AS notional_usd,
    price * quantity / sum(price * quantity) OVER (PARTITION BY symbol, trade_date) AS day_share
FROM silver_trades
QUALIFY size_rank <= 10
