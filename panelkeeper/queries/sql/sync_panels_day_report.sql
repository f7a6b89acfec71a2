-- A needed family gets one row per roster key of the day.
WITH days AS (
    SELECT date, list(dataset) AS due,
           (SELECT count(*) FROM last_roster r WHERE r.date = n.date) AS roster_keys
    FROM needed n GROUP BY date
)
SELECT date, len(due)::INT AS families, roster_keys = 0 AS skipped,
       if(list_contains(due, 'bar'), roster_keys, 0) AS bar_rows,
       if(list_contains(due, 'mv_basic'), roster_keys, 0) AS mv_basic_rows,
       if(list_contains(due, 'valuation'), roster_keys, 0) AS valuation_rows,
       (SELECT count(*) FROM boundaries b WHERE b.date = days.date) AS boundary_count,
       (sum(len(due) * roster_keys) OVER (ORDER BY date))::BIGINT AS filled_rows
FROM days
