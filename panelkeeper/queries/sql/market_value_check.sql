-- Stored values that miss their implied value by more than the tolerance.
WITH paired AS (
    SELECT date, symbol, b.close, b.volume, m.tot_mv, m.a_mv, m.turnrate, m.ttl_shr, m.circ_shr
    FROM store b JOIN store m USING (date, symbol)
    WHERE b.dataset = 'bar' AND m.dataset = 'mv_basic'
)
FROM (
    SELECT date, symbol, 'tot_mv' AS field, tot_mv AS stored_value, close * ttl_shr AS implied_value
    FROM paired WHERE close > 0 AND ttl_shr > 0
    UNION ALL
    SELECT date, symbol, 'a_mv', a_mv, close * circ_shr FROM paired WHERE close > 0 AND circ_shr > 0
    UNION ALL
    SELECT date, symbol, 'turnrate', turnrate, 100 * volume / circ_shr
    FROM paired WHERE volume > 0 AND circ_shr > 0
) WHERE abs(stored_value - implied_value) > 0.0001 + 0.01 * implied_value
