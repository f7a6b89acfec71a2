-- Every expected cell is covered, explained or missing.
SELECT date, dataset, count(*) AS expected, count(*) FILTER (state = 'covered') AS covered,
       count(*) FILTER (state = 'explained') AS explained,
       count(*) FILTER (state = 'missing') AS missing, bool_and(state <> 'missing') AS is_complete
FROM cell_states GROUP BY date, dataset
