-- Years with coverage but no stored row.
SELECT DISTINCT dataset, year(date)::INT AS year FROM drift WHERE kind = 'stale'
