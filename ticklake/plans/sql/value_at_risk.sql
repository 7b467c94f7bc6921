WITH closes AS (
    SELECT symbol, trade_dt, unnest(['usd', 'brl']) AS currency, unnest([close, close_brl]) AS price
    FROM {{candle_resample}}
    WHERE candle_interval = '1h'
), sorted AS (
    SELECT symbol, currency, count(*) AS return_count,
        list_sort(list(later.price / earlier.price - 1))[:(count(*) + 19) // 20] AS worst
    FROM closes later JOIN closes earlier USING (symbol, currency)
    WHERE later.trade_dt = earlier.trade_dt + INTERVAL 1 HOUR
      AND later.price > 0 AND earlier.price > 0
    GROUP BY symbol, currency
)
SELECT symbol, currency, return_count, worst[-1] AS var_return, list_avg(worst) AS shortfall_return
FROM sorted
