-- Distinct deliveries by endpoint and hour of arrival.
SELECT endpoint, date_trunc('hour', received_at) AS window_start, count(*) AS deliveries,
       count(*) FILTER (symbol IS NULL OR date IS NULL) AS unusable,
       count(symbol) FILTER (received_at > date + INTERVAL 18 HOUR) AS late
FROM (SELECT DISTINCT ON (seq) * FROM metric_feed) LEFT JOIN stamps ON stamp = trade_date
GROUP BY ALL
