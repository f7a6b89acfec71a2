-- Live entries stay, expired ones go, and new absences are booked now.
FROM live
UNION ALL
SELECT DISTINCT date, symbol, 'boundary', TIMESTAMP '2026-01-30 18:00:00' FROM boundaries
