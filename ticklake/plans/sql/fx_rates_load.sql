SELECT exchange_date, usd_brl, is_fallback
FROM {{fx_rates_decode}}
WHERE fetch_id = (SELECT last(fetch_id ORDER BY fetched_timestamp, fetch_id) FROM fx_responses)
