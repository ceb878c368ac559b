WITH m AS (SELECT max(yyyymm) AS m FROM country_summary),
reach AS (
  SELECT origin, count(DISTINCT country) AS k FROM country_summary
  WHERE yyyymm = (SELECT m FROM m) GROUP BY origin)
SELECT k AS countries, count(*) AS origins FROM reach GROUP BY k
