-- Missing cells are filled from their last delivery; the past ones that remain get a reason.
WITH absent AS (
    SELECT m.*, s.flag, s.seq IS NOT NULL AS answered
    FROM missing_stock m ANTI JOIN bars USING (date, symbol)
    LEFT JOIN last_status s USING (date, symbol) WHERE date < '2026-01-30'
),
explained AS (
    SELECT date, symbol,
           CASE WHEN date IN (SELECT date FROM absent WHERE NOT is_boundary
                              GROUP BY date HAVING NOT bool_or(answered)) THEN 'unknown'
                WHEN is_boundary THEN 'boundary' WHEN flag = 1 THEN 'suspended'
                WHEN flag = 0 THEN 'anomaly' ELSE 'code_change' END AS reason
    FROM absent
),
counted AS (
    SELECT *, if(reason IN ('anomaly', 'unknown'), 1 + coalesce(attempts, 0), NULL) AS tries
    FROM explained LEFT JOIN saved_attempts USING (date, symbol)
)
SELECT date, symbol,
       CASE WHEN seq IS NOT NULL THEN 'filled' WHEN reason IS NULL THEN 'pending'
            WHEN tries IS NULL THEN 'booked' WHEN tries < 3 THEN 'suspect'
            ELSE 'promoted' END AS outcome,
       reason, tries AS attempts, open, high, low, close, volume, amount, pre_close
FROM missing_stock LEFT JOIN last_bars USING (date, symbol) LEFT JOIN counted USING (date, symbol)
