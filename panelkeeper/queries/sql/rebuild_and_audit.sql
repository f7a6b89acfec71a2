-- The report of a rebuild of the three families.
WITH own AS (FROM panel_store SEMI JOIN families USING (dataset)),
own_drift AS (FROM drift SEMI JOIN families USING (dataset))
SELECT coalesce((SELECT string_agg(y::VARCHAR, ',' ORDER BY y)
                 FROM (SELECT DISTINCT year(date) AS y FROM own)), '') AS years,
       (SELECT count(*) FROM own) AS covered_rows,
       NOT EXISTS (FROM own) AS is_empty,
       (SELECT count(*) FROM own_drift WHERE kind = 'added') AS drift_added,
       (SELECT count(*) FROM own_drift WHERE kind = 'removed') AS drift_removed,
       coalesce((SELECT string_agg(pair, ',' ORDER BY pair)
                 FROM (SELECT DISTINCT dataset || '/' || year(date) AS pair
                       FROM own_drift WHERE kind = 'stale')), '') AS stale_years,
       coalesce(string_agg(date::VARCHAR, ',' ORDER BY date), '') AS flagged_days,
       coalesce(sum(anomaly_count), 0)::BIGINT AS removed_rows
FROM audited_days WHERE flagged
