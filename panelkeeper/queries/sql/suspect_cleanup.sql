-- Saved suspects that are neither covered as stock nor booked by a live entry.
SELECT date, symbol, sum(attempts)::BIGINT AS attempts, last(status ORDER BY seq) AS status,
       coalesce(last(reason ORDER BY seq), 'unknown') AS reason,
       last(last_seen ORDER BY seq) FILTER (last_seen IS NOT NULL) AS last_seen
FROM retry_log ANTI JOIN live USING (date, symbol)
ANTI JOIN (FROM coverage WHERE dataset = 'stock') USING (date, symbol)
WHERE run_no = 0 GROUP BY date, symbol
