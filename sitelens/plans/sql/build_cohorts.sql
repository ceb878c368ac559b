{cohort},
techs(app) AS (VALUES ('WordPress'), ('React'), ('PHP'), ('Vue.js'), ('Google AdSense'), ('AngularJS'))
SELECT 'id' AS country, 'origins' AS cohort, origin FROM cohort
UNION
SELECT DISTINCT 'id', replace(replace(lower(t.app), '.', '_'), ' ', '_'), c.origin
FROM technologies t JOIN cohort c ON rtrim(t.url, '/') = c.origin
WHERE t.crawl_date = (SELECT max(crawl_date) FROM lighthouse) AND t.app IN (SELECT app FROM techs)
