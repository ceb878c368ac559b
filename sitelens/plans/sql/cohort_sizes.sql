WITH newest AS (SELECT country, max(yyyymm) AS yyyymm FROM field_visits GROUP BY country),
appear AS (SELECT yyyymm, origin, count(country) AS appearances FROM country_summary GROUP BY ALL),
base AS (
  SELECT DISTINCT f.country, f.origin FROM field_visits f JOIN newest n USING (country, yyyymm)
  JOIN appear a ON a.yyyymm = f.yyyymm AND a.origin = f.origin AND a.appearances = 1),
techs(app) AS (VALUES ('WordPress'), ('React'), ('PHP'), ('Vue.js'), ('Google AdSense'), ('AngularJS')),
names AS (SELECT 'origins' AS cohort UNION ALL SELECT replace(replace(lower(app), '.', '_'), ' ', '_') FROM techs),
members AS (
  SELECT country, 'origins' AS cohort, origin FROM base
  UNION
  SELECT DISTINCT b.country, replace(replace(lower(t.app), '.', '_'), ' ', '_'), b.origin
  FROM technologies t JOIN base b ON rtrim(t.url, '/') = b.origin
  WHERE t.crawl_date = (SELECT max(crawl_date) FROM lighthouse) AND t.app IN (SELECT app FROM techs)),
grid AS (SELECT c.country, n.cohort FROM (SELECT DISTINCT country FROM field_visits) c, names n)
SELECT g.country, g.cohort, count(m.origin) AS origins
FROM grid g LEFT JOIN members m ON m.country = g.country AND m.cohort = g.cohort
GROUP BY g.country, g.cohort
