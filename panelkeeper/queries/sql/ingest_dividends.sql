-- Every usable dividend row of a known security, repeats included.
FROM dividends SEMI JOIN instruments USING (symbol) WHERE date BETWEEN '2016-01-01' AND '2026-01-30'
