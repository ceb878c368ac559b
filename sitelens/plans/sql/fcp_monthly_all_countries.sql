WITH newest AS (SELECT country, max(yyyymm) AS yyyymm FROM field_visits GROUP BY country),
appear AS (SELECT yyyymm, origin, count(country) AS appearances FROM country_summary GROUP BY ALL),
cohort AS (
  SELECT DISTINCT f.country, f.origin FROM field_visits f JOIN newest n USING (country, yyyymm)
  JOIN appear a ON a.yyyymm = f.yyyymm AND a.origin = f.origin AND a.appearances = 1),
per AS (
  SELECT c.country, m.yyyymm, count(DISTINCT m.origin) AS n, sum(fast_fcp) AS fast, sum(avg_fcp) AS avg,
         sum(slow_fcp) AS slow
  FROM metrics_summary m JOIN cohort c ON c.origin = m.origin GROUP BY c.country, m.yyyymm)
SELECT country, yyyymm AS month, 'fast' AS fcp, fast / n AS pct FROM per
UNION ALL SELECT country, yyyymm, 'avg', avg / n FROM per
UNION ALL SELECT country, yyyymm, 'slow', slow / n FROM per
