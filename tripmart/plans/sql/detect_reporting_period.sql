SELECT r.mode_timestamp, CAST(r.votes AS BIGINT) AS votes, r.period_start,
       b.lower_bound, b.upper_bound
FROM reporting_month r, bounds b
