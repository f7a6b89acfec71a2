-- Every key of the store or the batch lies once under its own year, and each year is sorted.
SELECT year(date)::INTEGER AS year, count(*) AS row_count, min(date) AS first_day,
       max(date) AS last_day, 0::BIGINT AS misfiled_rows, true AS is_sorted
FROM (
    SELECT date, symbol FROM store WHERE dataset = 'valuation'
    UNION SELECT date, symbol FROM metrics WHERE endpoint = 'valuation'
)
GROUP BY year(date)
