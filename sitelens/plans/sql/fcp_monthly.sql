{cohort},
per_month AS (
  SELECT yyyymm, count(DISTINCT origin) AS n, sum(fast_fcp) AS fast, sum(avg_fcp) AS avg,
         sum(slow_fcp) AS slow
  FROM metrics_summary WHERE origin IN (SELECT origin FROM cohort) GROUP BY yyyymm)
SELECT yyyymm AS month, 'fast' AS fcp, fast / n AS pct FROM per_month
UNION ALL SELECT yyyymm, 'avg', avg / n FROM per_month
UNION ALL SELECT yyyymm, 'slow', slow / n FROM per_month
