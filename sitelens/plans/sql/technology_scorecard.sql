{cohort},
techs(app) AS (VALUES ('WordPress'), ('React'), ('PHP'), ('Vue.js'), ('Google AdSense'), ('AngularJS')),
names AS (SELECT 'origins' AS cohort UNION ALL SELECT replace(replace(lower(app), '.', '_'), ' ', '_') FROM techs),
members AS (
  SELECT 'origins' AS cohort, origin FROM cohort
  UNION
  SELECT DISTINCT replace(replace(lower(t.app), '.', '_'), ' ', '_'), c.origin
  FROM technologies t JOIN cohort c ON rtrim(t.url, '/') = c.origin
  WHERE t.crawl_date = (SELECT max(crawl_date) FROM lighthouse) AND t.app IN (SELECT app FROM techs)),
d1 AS (SELECT max(crawl_date) AS d FROM lighthouse WHERE client = 'mobile' AND crawl_date LIKE '%01'),
lab AS (
  SELECT m.cohort, CASE WHEN json_valid(l.report) AND json_type(l.report) = 'OBJECT' THEN l.report END AS r
  FROM lighthouse l JOIN members m ON l.url = m.origin || '/'
  WHERE l.client = 'mobile' AND l.crawl_date = (SELECT d FROM d1)),
perf AS (SELECT cohort, CASE WHEN json_type(json_extract(r, '$.categories.performance.score')) IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(CAST(CAST(json_extract(r, '$.categories.performance.score') AS VARCHAR) AS DECIMAL(28,9)) * 100 AS DOUBLE) END AS v FROM lab WHERE r IS NOT NULL AND json_extract(r, '$.categories.performance.score') IS NOT NULL AND json_type(json_extract(r, '$.categories.performance.score')) <> 'NULL' AND json_extract(r, '$.categories.accessibility.score') IS NOT NULL AND json_type(json_extract(r, '$.categories.accessibility.score')) <> 'NULL' AND json_extract(r, '$.categories."best-practices".score') IS NOT NULL AND json_type(json_extract(r, '$.categories."best-practices".score')) <> 'NULL' AND json_extract(r, '$.categories.seo.score') IS NOT NULL AND json_type(json_extract(r, '$.categories.seo.score')) <> 'NULL' AND json_extract(r, '$.categories.pwa.score') IS NOT NULL AND json_type(json_extract(r, '$.categories.pwa.score')) <> 'NULL'),
perf_ranked AS (
  SELECT cohort, v, row_number() OVER (PARTITION BY cohort ORDER BY v) AS rn, count(v) OVER (PARTITION BY cohort) AS n
  FROM perf WHERE v IS NOT NULL),
perf_med AS (SELECT cohort, v AS performance FROM perf_ranked WHERE rn = greatest(1, (49 * n + 99) // 100)),
weights AS (
  SELECT m.cohort, p.bytesTotal / 1024.0 AS v FROM summary_pages p JOIN members m ON p.url = m.origin || '/'
  WHERE p.client = 'mobile' AND p.crawl_date = (SELECT d FROM d1)),
weight_ranked AS (
  SELECT cohort, v, row_number() OVER (PARTITION BY cohort ORDER BY v) AS rn, count(v) OVER (PARTITION BY cohort) AS n
  FROM weights WHERE v IS NOT NULL),
weight_med AS (SELECT cohort, v AS weight_kib FROM weight_ranked WHERE rn = greatest(1, (49 * n + 99) // 100)),
fast AS (
  SELECT m.cohort, sum(s.fast_fcp) / count(DISTINCT s.origin) AS fast_fcp
  FROM metrics_summary s JOIN members m ON s.origin = m.origin
  WHERE s.yyyymm = (SELECT m FROM newest) GROUP BY m.cohort),
sizes AS (SELECT cohort, count(*) AS origins FROM members GROUP BY cohort)
SELECT n.cohort, coalesce(z.origins, 0) AS origins, p.performance, w.weight_kib, f.fast_fcp
FROM names n LEFT JOIN sizes z USING (cohort) LEFT JOIN perf_med p USING (cohort)
LEFT JOIN weight_med w USING (cohort) LEFT JOIN fast f USING (cohort)
