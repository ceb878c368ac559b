{cohort},
rows AS (
  SELECT DISTINCT crawl_date, app, rtrim(url, '/') AS origin FROM technologies
  WHERE client = 'mobile' AND rtrim(url, '/') IN (SELECT origin FROM cohort)),
crawled AS (SELECT crawl_date, count(DISTINCT origin) AS crawled FROM rows GROUP BY crawl_date)
SELECT r.crawl_date, r.app, count(*) AS origins, c.crawled, count(*) / c.crawled AS share
FROM rows r JOIN crawled c USING (crawl_date) GROUP BY r.crawl_date, r.app, c.crawled
