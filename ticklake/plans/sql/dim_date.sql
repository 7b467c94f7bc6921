WITH days AS (
    SELECT unnest(generate_series(
        epoch_ms(min(instant))::DATE, epoch_ms(max(instant))::DATE, INTERVAL 1 DAY)) AS day
    FROM {{tick_instants}}
), dates AS (
    SELECT strftime(day, '%Y-%m-%d') AS calendar_date, isodow(day)::INTEGER AS day_of_week FROM days
)
SELECT dates.*, exchange_date IS NOT DISTINCT FROM calendar_date AS has_own_rate,
    coalesce(usd_brl, 5.5) AS usd_brl, exchange_date
FROM dates
LEFT JOIN {{rate_spans}} ON from_date <= calendar_date AND calendar_date < until_date
