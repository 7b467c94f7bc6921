SELECT page_id, symbol, kline_interval, fetched_timestamp, http_status, problem
FROM {{checked_pages}}
WHERE problem IS NOT NULL
