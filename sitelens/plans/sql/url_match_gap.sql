{cohort}
SELECT crawl_date, client,
  count(*) FILTER (WHERE url IN (SELECT origin || '/' FROM cohort)) AS exact,
  count(*) FILTER (WHERE rtrim(url, '/') IN (SELECT origin FROM cohort)) AS stripped
FROM lighthouse GROUP BY crawl_date, client
