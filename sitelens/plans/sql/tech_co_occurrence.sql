WITH rows AS (
  SELECT DISTINCT url, app FROM technologies
  WHERE client = 'mobile' AND crawl_date = (SELECT max(crawl_date) FROM technologies))
SELECT a.app AS app_a, b.app AS app_b, count(*) AS pages
FROM rows a JOIN rows b ON a.url = b.url AND a.app < b.app GROUP BY a.app, b.app
