WITH m AS (SELECT max(yyyymm) AS m FROM country_summary),
rows AS (
  SELECT DISTINCT origin, country FROM country_summary
  WHERE yyyymm = (SELECT m FROM m) AND country IS NOT NULL)
SELECT a.country AS country_a, b.country AS country_b, count(*) AS shared
FROM rows a JOIN rows b ON a.origin = b.origin AND a.country < b.country
GROUP BY a.country, b.country
