{cohort},
rows AS (
  SELECT crawl_date AS month, CASE WHEN json_valid(report) AND json_type(report) = 'OBJECT' THEN report END AS r FROM lighthouse
  WHERE client = 'mobile' AND crawl_date LIKE '%01' AND url IN (SELECT origin || '/' FROM cohort)),
complete AS (SELECT * FROM rows WHERE r IS NOT NULL AND json_extract(r, '$.categories.performance.score') IS NOT NULL AND json_type(json_extract(r, '$.categories.performance.score')) <> 'NULL' AND json_extract(r, '$.categories.accessibility.score') IS NOT NULL AND json_type(json_extract(r, '$.categories.accessibility.score')) <> 'NULL' AND json_extract(r, '$.categories."best-practices".score') IS NOT NULL AND json_type(json_extract(r, '$.categories."best-practices".score')) <> 'NULL' AND json_extract(r, '$.categories.seo.score') IS NOT NULL AND json_type(json_extract(r, '$.categories.seo.score')) <> 'NULL' AND json_extract(r, '$.categories.pwa.score') IS NOT NULL AND json_type(json_extract(r, '$.categories.pwa.score')) <> 'NULL'),
long AS (
  SELECT month, 'Performance' AS category, CASE WHEN json_type(json_extract(r, '$.categories.performance.score')) IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(CAST(CAST(json_extract(r, '$.categories.performance.score') AS VARCHAR) AS DECIMAL(28,9)) * 100 AS DOUBLE) END AS s FROM complete
  UNION ALL SELECT month, 'Accessibility' AS category, CASE WHEN json_type(json_extract(r, '$.categories.accessibility.score')) IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(CAST(CAST(json_extract(r, '$.categories.accessibility.score') AS VARCHAR) AS DECIMAL(28,9)) * 100 AS DOUBLE) END AS s FROM complete
  UNION ALL SELECT month, 'BestPractices' AS category, CASE WHEN json_type(json_extract(r, '$.categories."best-practices".score')) IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(CAST(CAST(json_extract(r, '$.categories."best-practices".score') AS VARCHAR) AS DECIMAL(28,9)) * 100 AS DOUBLE) END AS s FROM complete
  UNION ALL SELECT month, 'SEO' AS category, CASE WHEN json_type(json_extract(r, '$.categories.seo.score')) IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(CAST(CAST(json_extract(r, '$.categories.seo.score') AS VARCHAR) AS DECIMAL(28,9)) * 100 AS DOUBLE) END AS s FROM complete
  UNION ALL SELECT month, 'PWA' AS category, CASE WHEN json_type(json_extract(r, '$.categories.pwa.score')) IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(CAST(CAST(json_extract(r, '$.categories.pwa.score') AS VARCHAR) AS DECIMAL(28,9)) * 100 AS DOUBLE) END AS s FROM complete)
SELECT month, category, CAST(CASE WHEN s = 100 THEN 90 ELSE floor(s / 10) * 10 END AS INTEGER) AS bucket,
       count(*) AS pages
FROM long WHERE s IS NOT NULL GROUP BY ALL
