-- Each key's counter, run by run, restarting after it reaches three.
WITH RECURSIVE runs AS (
    SELECT date, symbol, run_no, sum(attempts)::BIGINT AS added,
           coalesce(last(reason ORDER BY seq), 'unknown') AS reason,
           row_number() OVER (PARTITION BY date, symbol ORDER BY run_no) AS step
    FROM retry_log GROUP BY date, symbol, run_no
),
counters AS (
    SELECT *, added AS attempts FROM runs WHERE step = 1
    UNION ALL
    SELECT r.*, r.added + if(c.attempts >= 3, 0, c.attempts)
    FROM counters c JOIN runs r ON r.date = c.date AND r.symbol = c.symbol AND r.step = c.step + 1
)
SELECT date, symbol, run_no, attempts, reason FROM counters WHERE attempts >= 3
