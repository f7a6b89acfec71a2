-- Gaps are counted in days and (day, family) pairs, coverage in cells.
FROM (SELECT count(DISTINCT date) AS missing_days, count(*) AS missing_pairs,
             min(date) AS first_missing_day,
             coalesce(string_agg(DISTINCT dataset, ',' ORDER BY dataset), '') AS families
      FROM needed)
POSITIONAL JOIN (SELECT count(*) FILTER (dataset = 'bar') AS bar_cells,
                        count(*) FILTER (dataset = 'mv_basic') AS mv_basic_cells,
                        count(*) FILTER (dataset = 'valuation') AS valuation_cells,
                        count(*) AS total_cells
                 FROM coverage SEMI JOIN families USING (dataset))
