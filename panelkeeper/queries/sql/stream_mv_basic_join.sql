-- The first deliveries of both endpoints.
SELECT date, symbol, m.tot_mv, m.a_mv, b.turnrate, b.ttl_shr, b.circ_shr,
       greatest(m.received_at, b.received_at) AS ready_at
FROM first_metrics m JOIN first_metrics b USING (date, symbol)
WHERE m.endpoint = 'mktvalue' AND b.endpoint = 'basic'
