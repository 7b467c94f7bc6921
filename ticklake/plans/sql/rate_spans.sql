-- Each official rate with the dates it applies to. The first also covers all dates before it.
SELECT exchange_date, usd_brl,
    CASE WHEN row_number() OVER dates = 1 THEN '' ELSE exchange_date END AS from_date,
    lead(exchange_date, 1, 'never') OVER dates AS until_date
FROM {{fx_rates_load}}
WHERE NOT is_fallback
WINDOW dates AS (ORDER BY exchange_date)
