WITH seen AS (
  SELECT DISTINCT rtrim(url, '/') AS site, crawl_date, app FROM technologies
  WHERE client = 'mobile' AND crawl_date LIKE '%01'),
share AS (SELECT origin AS site, yyyymm, sum(fast_fcp) AS x FROM metrics_summary GROUP BY origin, yyyymm),
crawls AS (
  SELECT site, crawl_date, x FROM (SELECT DISTINCT site, crawl_date FROM seen) c
  LEFT JOIN share USING (site) WHERE share.yyyymm = replace(crawl_date[1:7], '_', '')
  UNION ALL
  SELECT site, crawl_date, NULL FROM (SELECT DISTINCT site, crawl_date FROM seen) c
  WHERE NOT EXISTS (FROM share s WHERE s.site = c.site AND s.yyyymm = replace(crawl_date[1:7], '_', ''))),
steps AS (
  SELECT * FROM (
    SELECT site, crawl_date AS later, x AS x1, lag(crawl_date) OVER w AS earlier, lag(x) OVER w AS x0
    FROM crawls WINDOW w AS (PARTITION BY site ORDER BY crawl_date))
  WHERE x0 IS NOT NULL AND x1 IS NOT NULL),
-- Every technology with every step.
pairs AS (
  SELECT a.app, x0, x1, b.app IS NOT NULL AS was, n.app IS NOT NULL AS is_now
  FROM steps s CROSS JOIN (SELECT DISTINCT app FROM seen) a
  LEFT JOIN seen b ON b.site = s.site AND b.crawl_date = s.earlier AND b.app = a.app
  LEFT JOIN seen n ON n.site = s.site AND n.crawl_date = s.later AND n.app = a.app)
SELECT app, CASE WHEN was AND is_now THEN 'kept' WHEN was THEN 'dropped' WHEN is_now THEN 'adopted' ELSE 'absent' END AS status,
  count(*) AS steps, avg(x0) AS before, avg(x1) AS after
FROM pairs GROUP BY ALL
