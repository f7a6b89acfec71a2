-- Deliveries that differ from their key's delivery before.
SELECT date, symbol,
       (row_number() OVER (PARTITION BY date, symbol ORDER BY seq))::INT AS version_no,
       seq, open, high, low, close, volume, amount, pre_close
FROM (
    FROM (SELECT DISTINCT *, [open, high, low, close, volume, amount, pre_close] AS bar FROM bars)
    QUALIFY bar IS DISTINCT FROM lag(bar) OVER (PARTITION BY date, symbol ORDER BY seq)
)
