-- Every missing cell is filled, pending, retried or booked.
WITH absent AS (
    SELECT m.*, s.flag, s.seq IS NOT NULL AS answered
    FROM missing_stock m ANTI JOIN bars USING (date, symbol)
    LEFT JOIN last_status s USING (date, symbol)
),
fates AS (
    SELECT date, 'filled' AS fate FROM missing_stock SEMI JOIN bars USING (date, symbol)
    UNION ALL
    SELECT date,
           CASE WHEN date = '2026-01-30' THEN 'pending'
                WHEN date IN (SELECT date FROM absent WHERE NOT is_boundary
                              GROUP BY date HAVING NOT bool_or(answered)) THEN 'retry'
                WHEN NOT is_boundary AND flag = 0 THEN 'retry' ELSE 'booked' END
    FROM absent
)
SELECT *, (sum(filled) OVER (ORDER BY date))::BIGINT AS filled_total,
       (sum(retry) OVER (ORDER BY date))::BIGINT AS retry_total
FROM (
    SELECT date, count(*) AS missing, count(*) FILTER (fate = 'filled') AS filled,
           count(*) FILTER (fate = 'booked') AS booked, count(*) FILTER (fate = 'retry') AS retry,
           count(*) FILTER (fate = 'pending') AS pending
    FROM fates GROUP BY date
)
