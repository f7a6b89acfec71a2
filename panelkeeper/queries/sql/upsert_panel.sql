-- The last delivery of a key replaces its stored row whole.
WITH batch AS (SELECT *, true AS covered FROM last_metrics WHERE endpoint = 'valuation'),
kept AS (
    SELECT store.*, c.symbol IS NOT NULL AS covered
    FROM store ANTI JOIN batch USING (date, symbol)
    LEFT JOIN covered_keys c USING (dataset, date, symbol) WHERE dataset = 'valuation'
)
SELECT date, symbol, pe_ttm, pe_ttm_cut, pb_mrq, ps_ttm, pcf_ttm_oper, dy_ttm, covered
FROM (FROM batch UNION ALL BY NAME FROM kept)
