-- Each expected cell with the latest valuation that has any ratio.
SELECT e.date, e.symbol, v.date AS source_date, (e.date - v.date)::INT AS age_days,
       pe_ttm, pe_ttm_cut, pb_mrq, ps_ttm, pcf_ttm_oper, dy_ttm
FROM expected e ASOF LEFT JOIN (
    FROM store WHERE dataset = 'valuation'
    AND coalesce(pe_ttm, pe_ttm_cut, pb_mrq, ps_ttm, pcf_ttm_oper, dy_ttm) IS NOT NULL
) v ON e.symbol = v.symbol AND e.date >= v.date
