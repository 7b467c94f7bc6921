SELECT fetch_id, is_fallback, count(*) FILTER (NOT is_fallback) AS rate_count,
    min(exchange_date) FILTER (NOT is_fallback) AS first_date,
    max(exchange_date) FILTER (NOT is_fallback) AS last_date,
    last(usd_brl ORDER BY exchange_date) AS last_rate
FROM {{fx_rates_decode}}
GROUP BY ALL
