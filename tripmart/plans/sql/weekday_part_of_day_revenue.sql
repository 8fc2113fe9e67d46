, grouped AS (
    SELECT day_of_week, part_of_day, sum(revenue_cents) AS rev
    FROM fact GROUP BY day_of_week, part_of_day
)
SELECT day_of_week, part_of_day,
       '$' || CASE WHEN rev < 0 THEN '-' ELSE '' END
           || CASE WHEN abs(rev) // 100 = 0 THEN '' ELSE format('{:,}', abs(rev) // 100) END
           || '.' || lpad(CAST(abs(rev) % 100 AS VARCHAR), 2, '0') AS total_revenue
FROM grouped
ORDER BY rev DESC
