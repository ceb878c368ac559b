{cohort}
SELECT count(*) AS websites, app FROM technologies
WHERE crawl_date = (SELECT max(crawl_date) FROM lighthouse) AND client = 'mobile'
  AND rtrim(url, '/') IN (SELECT origin FROM cohort)
GROUP BY app
