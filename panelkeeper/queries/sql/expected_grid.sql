-- Every trading day with every A-share listed on it.
FROM expected
