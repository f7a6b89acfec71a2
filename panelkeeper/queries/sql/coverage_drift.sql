-- Keys that are in exactly one of store and coverage.
FROM drift
