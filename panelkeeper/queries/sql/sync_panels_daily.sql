-- Each of the last four days, synced at 18:00 of that day from the rows received by then.
WITH due AS (
    SELECT DISTINCT date, dataset FROM cell_states c
    WHERE date >= '2026-01-27' AND dataset <> 'stock' AND state <> 'covered'
      AND NOT EXISTS (
          FROM no_data n WHERE n.date = c.date AND n.symbol = c.symbol
          AND coalesce(last_seen + to_days(if(reason IN ('anomaly', 'unknown'), 30, 365))
                       >= c.date + INTERVAL 18 HOUR, true))
),
r AS (SELECT DISTINCT ON (date, symbol) * FROM roster
      WHERE received_at <= date + INTERVAL 18 HOUR ORDER BY seq DESC),
b AS (SELECT DISTINCT ON (date, symbol) * FROM bars
      WHERE received_at <= date + INTERVAL 18 HOUR ORDER BY seq),
seen AS (SELECT DISTINCT ON (endpoint, date, symbol) * FROM metrics SEMI JOIN r USING (date, symbol)
         WHERE received_at <= date + INTERVAL 18 HOUR ORDER BY seq),
m AS (FROM seen WHERE endpoint = 'mktvalue'),
s AS (FROM seen WHERE endpoint = 'basic'
      AND (EXISTS (FROM m WHERE m.date = seen.date AND m.symbol = seen.symbol)
           OR date NOT IN (SELECT date FROM m))),
fresh AS (
    SELECT dataset, date, symbol, open, high, low, close, volume, amount,
           upper_limit, lower_limit, adj_factor, turn_rate, is_suspended, is_st,
           m.tot_mv, m.a_mv, s.turnrate, s.ttl_shr, s.circ_shr,
           v.pe_ttm, v.pe_ttm_cut, v.pb_mrq, v.ps_ttm, v.pcf_ttm_oper, v.dy_ttm
    FROM r JOIN due USING (date)
    LEFT JOIN b USING (date, symbol) LEFT JOIN m USING (date, symbol)
    LEFT JOIN s USING (date, symbol)
    LEFT JOIN (FROM seen WHERE endpoint = 'valuation') v USING (date, symbol)
),
merged AS (
    FROM fresh UNION ALL BY NAME
    (FROM store ANTI JOIN fresh USING (dataset, date, symbol)
     WHERE date IN (SELECT date FROM history_days WHERE date >= '2026-01-27'))
)
SELECT dataset, date, symbol, open, high, low, close, volume, amount,
       upper_limit, lower_limit, adj_factor, turn_rate, is_suspended, is_st
FROM merged WHERE dataset = 'bar'
UNION ALL BY NAME
SELECT dataset, date, symbol, tot_mv, a_mv, turnrate, ttl_shr, circ_shr
FROM merged WHERE dataset = 'mv_basic'
UNION ALL BY NAME
SELECT dataset, date, symbol, pe_ttm, pe_ttm_cut, pb_mrq, ps_ttm, pcf_ttm_oper, dy_ttm
FROM merged WHERE dataset = 'valuation'
