{cohort},
crawls AS (
  SELECT crawl_date, row_number() OVER (ORDER BY crawl_date DESC) AS k
  FROM (SELECT DISTINCT crawl_date FROM lighthouse WHERE client = 'mobile' AND crawl_date LIKE '%01')),
rows AS (
  SELECT crawl_date, substr(url, 1, length(url) - 1) AS origin, CASE WHEN json_valid(report) AND json_type(report) = 'OBJECT' THEN report END AS r FROM lighthouse
  WHERE client = 'mobile' AND crawl_date IN (SELECT crawl_date FROM crawls WHERE k <= 2)
    AND url IN (SELECT origin || '/' FROM cohort)),
perf AS (
  SELECT crawl_date, origin, avg(CASE WHEN json_type(json_extract(r, '$.categories.performance.score')) IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(CAST(CAST(json_extract(r, '$.categories.performance.score') AS VARCHAR) AS DECIMAL(28,9)) * 100 AS DOUBLE) END) AS p FROM rows
  WHERE r IS NOT NULL AND json_extract(r, '$.categories.performance.score') IS NOT NULL AND json_type(json_extract(r, '$.categories.performance.score')) <> 'NULL' AND json_extract(r, '$.categories.accessibility.score') IS NOT NULL AND json_type(json_extract(r, '$.categories.accessibility.score')) <> 'NULL' AND json_extract(r, '$.categories."best-practices".score') IS NOT NULL AND json_type(json_extract(r, '$.categories."best-practices".score')) <> 'NULL' AND json_extract(r, '$.categories.seo.score') IS NOT NULL AND json_type(json_extract(r, '$.categories.seo.score')) <> 'NULL' AND json_extract(r, '$.categories.pwa.score') IS NOT NULL AND json_type(json_extract(r, '$.categories.pwa.score')) <> 'NULL' GROUP BY ALL),
w AS (
  SELECT origin,
    max(p) FILTER (WHERE crawl_date = (SELECT crawl_date FROM crawls WHERE k = 2)) AS before,
    max(p) FILTER (WHERE crawl_date = (SELECT crawl_date FROM crawls WHERE k = 1)) AS after
  FROM perf GROUP BY origin)
SELECT origin, before, after, after - before AS change FROM w WHERE before IS NOT NULL AND after IS NOT NULL
