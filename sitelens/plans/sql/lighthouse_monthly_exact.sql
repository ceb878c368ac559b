{cohort},
lab AS (
  SELECT crawl_date AS month,
    CASE WHEN json_valid(report) AND json_type(report) = 'OBJECT' THEN report END AS r
  FROM lighthouse
  WHERE client = 'mobile' AND crawl_date LIKE '%01' AND url IN (SELECT origin || '/' FROM cohort)),
scores AS (
  SELECT month,
    json_extract(r, '$.categories.performance.score') AS c0,
    json_extract(r, '$.categories.accessibility.score') AS c1,
    json_extract(r, '$.categories."best-practices".score') AS c2,
    json_extract(r, '$.categories.seo.score') AS c3,
    json_extract(r, '$.categories.pwa.score') AS c4
  FROM lab WHERE r IS NOT NULL),
complete AS (SELECT * FROM scores WHERE c0 IS NOT NULL AND json_type(c0) <> 'NULL' AND c1 IS NOT NULL AND json_type(c1) <> 'NULL' AND c2 IS NOT NULL AND json_type(c2) <> 'NULL' AND c3 IS NOT NULL AND json_type(c3) <> 'NULL' AND c4 IS NOT NULL AND json_type(c4) <> 'NULL'),
long AS (
  SELECT month, 'Performance' AS category, CASE WHEN json_type(c0) IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(CAST(CAST(c0 AS VARCHAR) AS DECIMAL(28,9)) * 100 AS DOUBLE) END AS score FROM complete
  UNION ALL SELECT month, 'Accessibility' AS category, CASE WHEN json_type(c1) IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(CAST(CAST(c1 AS VARCHAR) AS DECIMAL(28,9)) * 100 AS DOUBLE) END AS score FROM complete
  UNION ALL SELECT month, 'BestPractices' AS category, CASE WHEN json_type(c2) IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(CAST(CAST(c2 AS VARCHAR) AS DECIMAL(28,9)) * 100 AS DOUBLE) END AS score FROM complete
  UNION ALL SELECT month, 'SEO' AS category, CASE WHEN json_type(c3) IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(CAST(CAST(c3 AS VARCHAR) AS DECIMAL(28,9)) * 100 AS DOUBLE) END AS score FROM complete
  UNION ALL SELECT month, 'PWA' AS category, CASE WHEN json_type(c4) IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(CAST(CAST(c4 AS VARCHAR) AS DECIMAL(28,9)) * 100 AS DOUBLE) END AS score FROM complete),
ranked AS (
  SELECT month, category, score,
         row_number() OVER (PARTITION BY month, category ORDER BY score) AS rn,
         count(score) OVER (PARTITION BY month, category) AS n
  FROM long WHERE score IS NOT NULL)
SELECT g.month, g.category, r.score
FROM (SELECT DISTINCT month, category FROM long) g
LEFT JOIN ranked r ON r.month = g.month AND r.category = g.category
  AND r.rn = greatest(1, (49 * r.n + 99) // 100)
