-- The first reason that fits each past expected cell without a bar.
WITH absent AS (
    SELECT e.*, s.flag, s.seq IS NOT NULL AS answered
    FROM expected e ANTI JOIN bars USING (date, symbol)
    LEFT JOIN last_status s USING (date, symbol) WHERE date < '2026-01-30'
)
SELECT date, symbol,
       CASE WHEN date IN (SELECT date FROM absent WHERE NOT is_boundary
                          GROUP BY date HAVING NOT bool_or(answered)) THEN 'unknown'
            WHEN is_boundary THEN 'boundary' WHEN flag = 1 THEN 'suspended'
            WHEN flag = 0 THEN 'anomaly' ELSE 'code_change' END AS reason,
       no_data.reason AS booked_reason
FROM absent LEFT JOIN no_data USING (date, symbol)
