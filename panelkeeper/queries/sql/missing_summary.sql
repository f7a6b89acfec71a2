-- Coverage figures span all dates; gap figures span the expected cells.
FROM (SELECT count(DISTINCT date) AS covered_days, min(date) AS first_covered_day,
             max(date) AS last_covered_day, count(*) AS covered_cells
      FROM coverage WHERE dataset = 'stock')
POSITIONAL JOIN (SELECT count(DISTINCT date) AS missing_days, count(*) AS missing_cells,
                        count(DISTINCT symbol) AS missing_stocks, min(date) AS first_missing_day
                 FROM missing_stock)
