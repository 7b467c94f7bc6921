SELECT lag(instant) OVER (ORDER BY instant) AS start_timestamp, instant AS end_timestamp,
    instant - start_timestamp AS silent_ms
FROM {{tick_instants}}
QUALIFY silent_ms > 60000
