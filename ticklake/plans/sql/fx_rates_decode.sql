WITH answered AS (
    SELECT fetch_id, (CASE WHEN json_valid(body) THEN body::JSON END) -> '$[*]' AS items
    FROM fx_responses
    WHERE http_status BETWEEN 200 AND 299
), items AS (
    SELECT fetch_id, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM answered
), typed AS (
    SELECT fetch_id, place,
        CASE WHEN regexp_full_match(item ->> '$.data', '\d{1,2}/\d{1,2}/\d{4}')
             THEN strftime(try_strptime(item ->> '$.data', '%d/%m/%Y'), '%Y-%m-%d') END AS day,
        try_cast(item ->> '$.valor' AS DOUBLE) AS rate
    FROM items
    WHERE json_type(item) IS DISTINCT FROM 'OBJECT'
       OR (item -> '$.data')::VARCHAR NOT IN ('null', 'false', '0', '0.0', '""', '[]', '{}')
          AND (item -> '$.valor')::VARCHAR NOT IN ('null', 'false', '0', '0.0', '""', '[]', '{}')
), good AS (
    SELECT fetch_id FROM typed GROUP BY ALL
    HAVING bool_and(day IS NOT NULL AND isfinite(rate) IS TRUE)
)
SELECT fetch_id, day AS exchange_date, last(rate ORDER BY place) AS usd_brl, false AS is_fallback
FROM typed SEMI JOIN good USING (fetch_id)
GROUP BY ALL
UNION ALL
SELECT fetch_id, strftime(epoch_ms(fetched_timestamp), '%Y-%m-%d'), 5.5, true
FROM fx_responses ANTI JOIN good USING (fetch_id)
