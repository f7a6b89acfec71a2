-- The retry log folded to one row per key.
FROM tallied_attempts
