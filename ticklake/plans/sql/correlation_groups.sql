WITH RECURSIVE partners AS MATERIALIZED (
    SELECT symbol, first(other ORDER BY round(correlation, 12) DESC, other) AS partner
    FROM (
        SELECT unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS other,
            correlation
        FROM {{symbol_correlation}}
        WHERE correlation > 0
    )
    GROUP BY symbol
), links AS (
    SELECT symbol AS near, partner AS far FROM partners UNION SELECT partner, symbol FROM partners
), reach AS (
    SELECT symbol, symbol AS reached FROM silver_trades
    UNION
    SELECT symbol, far FROM reach JOIN links ON near = reached
)
SELECT symbol, partner, min(reached) AS group_id, count(*) AS group_size
FROM reach LEFT JOIN partners USING (symbol)
GROUP BY ALL
