-- A-share bars with their other families, by day and board.
SELECT date, board, count(*) AS stocks, count(*) FILTER (b.is_suspended) AS suspended,
       count(*) FILTER (b.is_st) AS special_treatment, sum(b.amount) AS amount,
       sum(m.tot_mv) AS tot_mv, median(v.pe_ttm) FILTER (v.pe_ttm > 0) AS median_pe
FROM store b JOIN symbols USING (symbol)
LEFT JOIN (FROM store WHERE dataset = 'mv_basic') m USING (date, symbol)
LEFT JOIN (FROM store WHERE dataset = 'valuation') v USING (date, symbol)
WHERE b.dataset = 'bar' AND is_a_share GROUP BY date, board
