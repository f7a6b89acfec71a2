-- Only stored closes on expected cells count as price history.
SELECT symbol, count(*) AS expected_days, count(close) AS priced_days, last_priced_day,
       max(close) FILTER (date = last_priced_day) AS last_close,
       count(*) FILTER (coalesce(date > last_priced_day, true)) AS days_behind
FROM (SELECT date, symbol, close,
             max(date) FILTER (close IS NOT NULL) OVER (PARTITION BY symbol) AS last_priced_day
      FROM expected LEFT JOIN (FROM store WHERE dataset = 'bar') USING (date, symbol))
GROUP BY symbol, last_priced_day
