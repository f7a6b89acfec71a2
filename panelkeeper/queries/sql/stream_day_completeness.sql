-- Each expected cell's first bar, against the live ledger.
SELECT date, count(*) AS expected, count(first_arrival) AS delivered,
       count(reason) FILTER (first_arrival IS NULL) AS explained,
       count(*) FILTER (first_arrival IS NULL AND reason IS NULL) AS missing,
       if(missing = 0, max(first_arrival) FILTER (reason IS NULL), NULL) AS completed_at
FROM expected LEFT JOIN live USING (date, symbol)
LEFT JOIN (SELECT date, symbol, min(received_at) AS first_arrival FROM bars GROUP BY ALL)
    USING (date, symbol)
GROUP BY date
