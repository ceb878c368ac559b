WITH newest AS (SELECT country, max(yyyymm) AS yyyymm FROM field_visits GROUP BY country),
appear AS (
  SELECT yyyymm, origin, count(country) AS appearances FROM country_summary GROUP BY yyyymm, origin)
SELECT DISTINCT f.country, f.yyyymm, f.origin
FROM field_visits f JOIN newest n ON f.country = n.country AND f.yyyymm = n.yyyymm
JOIN appear a ON a.yyyymm = f.yyyymm AND a.origin = f.origin AND a.appearances = 1
