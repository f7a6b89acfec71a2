-- Every usable valuation of a known security, repeats included.
SELECT seq, date, symbol, pe_ttm, pe_ttm_cut, pb_mrq, ps_ttm, pcf_ttm_oper, dy_ttm
FROM metrics SEMI JOIN instruments USING (symbol)
WHERE endpoint = 'valuation' AND date BETWEEN '2016-01-01' AND '2026-01-30'
