-- Each linked symbol with the end of its chain and its own first and last bar.
SELECT symbol, current_symbol, hops, first_day, last_day FROM chains JOIN spans USING (symbol)
