{cohort},
d1 AS (SELECT max(crawl_date) AS d FROM lighthouse WHERE client = 'mobile' AND crawl_date LIKE '%01'),
paint AS (
  SELECT origin, sum(fast_fcp) AS fast_fcp, sum(avg_fcp) AS avg_fcp, sum(slow_fcp) AS slow_fcp
  FROM metrics_summary WHERE yyyymm = (SELECT m FROM newest) GROUP BY origin),
lab AS (
  SELECT substr(url, 1, length(url) - 1) AS origin, CASE WHEN json_valid(report) AND json_type(report) = 'OBJECT' THEN report END AS r FROM lighthouse
  WHERE client = 'mobile' AND crawl_date = (SELECT d FROM d1) AND url LIKE '%/'),
perf AS (
  SELECT origin, avg(CASE WHEN json_type(json_extract(r, '$.categories.performance.score')) IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(CAST(CAST(json_extract(r, '$.categories.performance.score') AS VARCHAR) AS DECIMAL(28,9)) * 100 AS DOUBLE) END) AS performance FROM lab
  WHERE r IS NOT NULL AND json_extract(r, '$.categories.performance.score') IS NOT NULL AND json_type(json_extract(r, '$.categories.performance.score')) <> 'NULL' AND json_extract(r, '$.categories.accessibility.score') IS NOT NULL AND json_type(json_extract(r, '$.categories.accessibility.score')) <> 'NULL' AND json_extract(r, '$.categories."best-practices".score') IS NOT NULL AND json_type(json_extract(r, '$.categories."best-practices".score')) <> 'NULL' AND json_extract(r, '$.categories.seo.score') IS NOT NULL AND json_type(json_extract(r, '$.categories.seo.score')) <> 'NULL' AND json_extract(r, '$.categories.pwa.score') IS NOT NULL AND json_type(json_extract(r, '$.categories.pwa.score')) <> 'NULL' GROUP BY origin),
weight AS (
  SELECT substr(url, 1, length(url) - 1) AS origin, avg(bytesTotal / 1024.0) AS weight_kib FROM summary_pages
  WHERE client = 'mobile' AND crawl_date = (SELECT d FROM d1) AND url LIKE '%/' GROUP BY 1),
apps AS (
  SELECT origin, list_sort(list(DISTINCT app)) AS apps FROM (
    SELECT rtrim(url, '/') AS origin, app FROM technologies
    WHERE client = 'mobile' AND crawl_date = (SELECT d FROM d1)) GROUP BY origin)
SELECT c.origin, p.fast_fcp, p.avg_fcp, p.slow_fcp, f.performance, w.weight_kib,
  coalesce(a.apps, []::VARCHAR[]) AS apps
FROM cohort c LEFT JOIN paint p USING (origin) LEFT JOIN perf f USING (origin)
LEFT JOIN weight w USING (origin) LEFT JOIN apps a USING (origin)
