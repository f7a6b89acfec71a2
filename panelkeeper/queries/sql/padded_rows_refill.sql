-- Padded rows with the last delivery of each source that has any value.
WITH b AS (
    SELECT DISTINCT ON (date, symbol) date, symbol, open, high, low, close, volume, amount FROM bars
    WHERE coalesce(open, high, low, close, volume, amount) IS NOT NULL ORDER BY seq DESC
),
m AS (
    SELECT DISTINCT ON (date, symbol) date, symbol, tot_mv, a_mv FROM metrics
    WHERE endpoint = 'mktvalue' AND coalesce(tot_mv, a_mv) IS NOT NULL ORDER BY seq DESC
),
s AS (
    SELECT DISTINCT ON (date, symbol) date, symbol, turnrate, ttl_shr, circ_shr FROM metrics
    WHERE endpoint = 'basic' AND coalesce(turnrate, ttl_shr, circ_shr) IS NOT NULL ORDER BY seq DESC
),
v AS (
    SELECT DISTINCT ON (date, symbol) date, symbol, COLUMNS('_ttm|_mrq') FROM metrics
    WHERE endpoint = 'valuation'
      AND coalesce(pe_ttm, pe_ttm_cut, pb_mrq, ps_ttm, pcf_ttm_oper, dy_ttm) IS NOT NULL
    ORDER BY seq DESC
),
padded AS (
    FROM store WHERE CASE dataset
        WHEN 'bar' THEN coalesce(open, high, low, close, volume, amount)
        WHEN 'mv_basic' THEN coalesce(tot_mv, a_mv, turnrate, ttl_shr, circ_shr)
        ELSE coalesce(pe_ttm, pe_ttm_cut, pb_mrq, ps_ttm, pcf_ttm_oper, dy_ttm) END IS NULL
)
FROM (
    SELECT 'bar' AS dataset, * FROM b
    UNION ALL BY NAME SELECT 'mv_basic' AS dataset, * FROM m FULL JOIN s USING (date, symbol)
    UNION ALL BY NAME SELECT 'valuation' AS dataset, * FROM v
) SEMI JOIN padded USING (dataset, date, symbol)
