-- Each run judges the suspects of the run before anew; one idle run follows the last busy one.
WITH RECURSIVE unfilled AS (FROM missing_stock ANTI JOIN bars USING (date, symbol)),
judged AS (
    SELECT 0 AS run_no, date, is_boundary, flag, seq IS NOT NULL AS answered,
           coalesce(attempts, 0) AS attempts, true AS failed
    FROM unfilled LEFT JOIN last_status USING (date, symbol)
    LEFT JOIN saved_attempts USING (date, symbol) WHERE date < '2026-01-30'
    UNION ALL
    SELECT run_no + 1, date, is_boundary, flag, answered, attempts + 1,
           coalesce(NOT bool_or(if(is_boundary, NULL, answered)) OVER (PARTITION BY date)
                    OR (NOT is_boundary AND flag = 0), false)
    FROM judged WHERE failed AND (run_no = 0 OR attempts < 3)
),
events AS (
    SELECT 1 AS run_no, 'filled' AS event FROM missing_stock SEMI JOIN bars USING (date, symbol)
    UNION ALL
    SELECT run_no, CASE WHEN NOT failed THEN 'booked' WHEN attempts < 3 THEN 'suspect'
                        ELSE 'promoted' END
    FROM judged WHERE run_no > 0
),
runs AS (
    SELECT unnest(generate_series(1, coalesce(max(run_no), 0) + 1))::INT AS run_no,
           (SELECT count(*) FROM unfilled WHERE date = '2026-01-30') AS pending
    FROM events
)
SELECT run_no, count(event) + pending AS missing, count(*) FILTER (event = 'filled') AS filled,
       pending, count(*) FILTER (event = 'booked') AS booked,
       count(*) FILTER (event IN ('suspect', 'promoted')) AS failed,
       count(*) FILTER (event = 'promoted') AS promoted
FROM runs LEFT JOIN events USING (run_no) GROUP BY run_no, pending
