-- Years come from the data, everything else from coverage.
SELECT dataset,
       coalesce((SELECT string_agg(y::VARCHAR, ',' ORDER BY y)
                 FROM (SELECT DISTINCT year(date) AS y FROM panel_store s
                       WHERE s.dataset = d.dataset)), '') AS years,
       count(DISTINCT date) AS covered_days, min(date) AS first_day, max(date) AS last_day,
       count(date) AS covered_cells
FROM (SELECT unnest(['bar', 'mv_basic', 'valuation', 'stock', 'index', 'etf']) AS dataset) d
LEFT JOIN coverage USING (dataset) GROUP BY dataset
