-- Cell states by family, year and board, with subtotals.
SELECT coalesce(dataset, 'all') AS family, coalesce(y, 'all') AS year, coalesce(b, 'all') AS board,
       count(*) AS expected, count(*) FILTER (state = 'covered') AS covered,
       count(*) FILTER (state = 'explained') AS explained,
       count(*) FILTER (state = 'missing') AS missing,
       count(*) FILTER (state <> 'missing') / count(*) AS complete_share
FROM (SELECT dataset, year(date)::VARCHAR AS y, board AS b, state
      FROM cell_states WHERE dataset <> 'stock')
GROUP BY ROLLUP (dataset, y, b) HAVING count(*) > 0
