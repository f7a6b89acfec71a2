-- A panel sync settles every cell of a day that has a roster, and leaves the other days alone.
SELECT date, dataset AS family,
       if(date IN (SELECT date FROM roster), 0, coalesce(missing_cells, 0)) AS missing_cells
FROM (SELECT date, unnest(['bar', 'mv_basic', 'valuation']) AS dataset FROM history_days)
LEFT JOIN needed USING (date, dataset)
