-- A key that several families lack is booked once.
SELECT DISTINCT date, symbol FROM boundaries
