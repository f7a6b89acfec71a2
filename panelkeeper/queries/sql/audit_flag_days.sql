-- Trading days with unexplained absences, against their threshold.
FROM audited_days
