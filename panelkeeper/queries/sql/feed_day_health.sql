-- Each expected cell's first arrival from each source.
WITH arrived AS (
    SELECT source, date, symbol, min(received_at) AS first_arrival
    FROM (
        SELECT 'roster' AS source, date, symbol, received_at FROM roster
        UNION ALL SELECT 'bar', date, symbol, received_at FROM bars
        UNION ALL SELECT 'status', date, symbol, received_at FROM statuses
        UNION ALL SELECT endpoint, date, symbol, received_at FROM metrics
                  WHERE endpoint IN ('mktvalue', 'basic', 'valuation')
    ) GROUP BY ALL
)
SELECT date, source, count(*) AS expected, count(first_arrival) AS delivered,
       count(*) FILTER (first_arrival <= date + INTERVAL 18 HOUR) AS on_time,
       count(first_arrival) = 0 AS is_outage
FROM (SELECT *, unnest(['roster', 'bar', 'status', 'mktvalue', 'basic', 'valuation']) AS source
      FROM expected)
LEFT JOIN arrived USING (source, date, symbol) GROUP BY date, source
