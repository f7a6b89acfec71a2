-- Missing days belong together until a day that is not missing comes between them.
SELECT symbol, min(date) AS start_date, max(date) AS end_date, count(*) AS day_count
FROM (SELECT *, count(*) FILTER (state <> 'missing') OVER (PARTITION BY symbol ORDER BY date) AS run
      FROM cell_states WHERE dataset = 'stock')
WHERE state = 'missing' GROUP BY symbol, run
