-- Fields whose first and last delivery differ.
WITH sent AS (
    FROM (SELECT 'bar' AS source, * FROM bars
          UNION ALL BY NAME
          SELECT * RENAME (endpoint AS source) FROM metrics WHERE endpoint <> 'bar')
    UNPIVOT INCLUDE NULLS (
        value FOR field IN (COLUMNS(* EXCLUDE (source, seq, date, symbol, received_at))))
)
SELECT source, date, symbol, field, first(value ORDER BY seq) AS old_value,
       last(value ORDER BY seq) AS new_value, count(DISTINCT seq) AS deliveries
FROM sent
WHERE list_contains(CASE source
    WHEN 'bar' THEN ['open', 'high', 'low', 'close', 'volume', 'amount', 'pre_close']
    WHEN 'mktvalue' THEN ['tot_mv', 'a_mv']
    WHEN 'basic' THEN ['turnrate', 'ttl_shr', 'circ_shr']
    WHEN 'valuation' THEN ['pe_ttm', 'pe_ttm_cut', 'pb_mrq', 'ps_ttm', 'pcf_ttm_oper', 'dy_ttm']
    END, field)
GROUP BY source, date, symbol, field HAVING old_value IS DISTINCT FROM new_value
