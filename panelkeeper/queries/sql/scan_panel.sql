-- Stored valuations of Shenzhen securities in the range.
SELECT date, symbol, pe_ttm, pe_ttm_cut, pb_mrq, ps_ttm, pcf_ttm_oper, dy_ttm FROM store
WHERE dataset = 'valuation' AND date BETWEEN '2018-01-10' AND '2026-01-15'
  AND symbol IN (SELECT symbol FROM instruments WHERE starts_with(symbol, 'SZSE.'))
