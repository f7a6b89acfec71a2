-- A run takes the days skipped so far plus as many new ones as fit into 120.
WITH RECURSIVE days AS (
    SELECT date, row_number() OVER (ORDER BY date) AS position,
           count(*) * (SELECT count(*) FROM last_roster r WHERE r.date = n.date) AS written
    FROM needed n GROUP BY date
),
runs AS (
    SELECT 1 AS run_no, 0::BIGINT AS done, 120::BIGINT AS reach
    UNION ALL
    SELECT run_no + 1, reach,
           reach + 120 - (SELECT count(*) FROM days WHERE position <= reach AND written = 0)
    FROM runs
    WHERE EXISTS (FROM days WHERE position > done AND position <= reach AND written > 0)
)
SELECT run_no, count(date) AS checked_days, count(*) FILTER (written = 0) AS skipped_days,
       coalesce(sum(written), 0)::BIGINT AS filled_rows,
       min(date) AS first_day, max(date) AS last_day
FROM runs LEFT JOIN days ON position <= reach AND (position > done OR written = 0)
GROUP BY run_no
