SELECT symbol, trade_id, trade_timestamp, price, update_id, best_bid_price, best_ask_price,
    quote_age_ms
FROM {{quoted_trades}}
