-- Both bronze tables, with the members of each payload read in every way that a rule needs.
WITH landed AS (
    SELECT 'bronze_trades' AS source_table, * FROM bronze_trades
    UNION ALL
    SELECT 'bronze_book_ticker', * FROM bronze_book_ticker
), parsed AS (
    SELECT *, CASE WHEN json_valid(raw_json) THEN raw_json::JSON END AS doc,
        ['s', 't', 'p', 'q', 'T', 'm', 'u', 'b', 'B', 'a', 'A', 'E'] AS names,
        list_transform(names, lambda name: {
            'kind': json_type(doc, '$.' || name),
            'text': json_extract_string(doc, '$.' || name)
        }) AS members
    FROM landed
), typed AS (
    SELECT * EXCLUDE (symbol, names, members), symbol AS bronze_symbol,
        map(names, list_transform(members, lambda it: {
            'kind': it.kind,
            'text': it.text,
            'amount': CASE
                WHEN it.kind IS NULL THEN 0
                WHEN regexp_full_match(it.text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                    AND isfinite(try_cast(it.text AS DOUBLE)) THEN try_cast(it.text AS DOUBLE) END,
            'whole': CASE
                WHEN regexp_full_match(it.text, '\s*[+-]?\d+\s*') THEN try_cast(it.text AS BIGINT)
                WHEN it.kind = 'DOUBLE'
                    THEN try_cast(trunc(try_cast(it.text AS DOUBLE)) AS BIGINT) END,
            'instant': CASE
                WHEN it.kind LIKE '%BIGINT' THEN nullif(try_cast(it.text AS BIGINT), 0) END
        })) AS member
    FROM parsed
)
SELECT *,
    json_type(doc) IS NOT DISTINCT FROM 'OBJECT'
        AND coalesce(member['s'].kind, 'VARCHAR') = 'VARCHAR' AS is_readable,
    coalesce(nullif(lower(member['s'].text), ''), 'unknown') AS symbol,
    coalesce(member['E'].instant, member['T'].instant) AS event_time
FROM typed
