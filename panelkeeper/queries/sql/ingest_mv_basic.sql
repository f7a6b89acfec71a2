-- Market values lead; share counts stand alone only on a day without any.
WITH known AS (FROM first_metrics SEMI JOIN instruments USING (symbol)),
m AS (SELECT date, symbol, tot_mv, a_mv FROM known WHERE endpoint = 'mktvalue'),
b AS (SELECT date, symbol, turnrate, ttl_shr, circ_shr FROM known WHERE endpoint = 'basic')
(FROM m LEFT JOIN b USING (date, symbol)) UNION ALL BY NAME (FROM b ANTI JOIN m USING (date))
