-- The relation "merged", which the including statement defines, at the official rates if any.
SELECT merged.* REPLACE (
    coalesce(rate.usd_brl, merged.usd_brl) AS usd_brl,
    coalesce(
        if(merged.usd_brl = rate.usd_brl AND merged.exchange_date = rate.exchange_date,
            price_brl, NULL),
        price * rate.usd_brl, price_brl) AS price_brl,
    coalesce(rate.exchange_date, merged.exchange_date) AS exchange_date)
FROM merged LEFT JOIN {{rate_spans}} rate ON from_date <= trade_date AND trade_date < until_date
