WITH rows AS (
  SELECT crawl_date, client, report, CASE WHEN json_valid(report) AND json_type(report) = 'OBJECT' THEN report END AS r FROM lighthouse)
SELECT crawl_date, client, count(*) AS rows,
  count(*) FILTER (WHERE report IS NULL) AS null_reports,
  count(*) FILTER (WHERE report IS NOT NULL AND r IS NULL) AS malformed,
  count(*) FILTER (WHERE r IS NOT NULL AND NOT ((json_extract(r, '$.categories.performance.score') IS NOT NULL AND json_type(json_extract(r, '$.categories.performance.score')) <> 'NULL') AND (json_extract(r, '$.categories.accessibility.score') IS NOT NULL AND json_type(json_extract(r, '$.categories.accessibility.score')) <> 'NULL') AND (json_extract(r, '$.categories."best-practices".score') IS NOT NULL AND json_type(json_extract(r, '$.categories."best-practices".score')) <> 'NULL') AND (json_extract(r, '$.categories.seo.score') IS NOT NULL AND json_type(json_extract(r, '$.categories.seo.score')) <> 'NULL') AND (json_extract(r, '$.categories.pwa.score') IS NOT NULL AND json_type(json_extract(r, '$.categories.pwa.score')) <> 'NULL'))) AS incomplete,
  count(*) FILTER (WHERE r IS NOT NULL AND (((json_extract(r, '$.categories.performance.score') IS NOT NULL AND json_type(json_extract(r, '$.categories.performance.score')) <> 'NULL') AND NOT json_type(json_extract(r, '$.categories.performance.score')) IN ('BIGINT','UBIGINT','DOUBLE')) OR ((json_extract(r, '$.categories.accessibility.score') IS NOT NULL AND json_type(json_extract(r, '$.categories.accessibility.score')) <> 'NULL') AND NOT json_type(json_extract(r, '$.categories.accessibility.score')) IN ('BIGINT','UBIGINT','DOUBLE')) OR ((json_extract(r, '$.categories."best-practices".score') IS NOT NULL AND json_type(json_extract(r, '$.categories."best-practices".score')) <> 'NULL') AND NOT json_type(json_extract(r, '$.categories."best-practices".score')) IN ('BIGINT','UBIGINT','DOUBLE')) OR ((json_extract(r, '$.categories.seo.score') IS NOT NULL AND json_type(json_extract(r, '$.categories.seo.score')) <> 'NULL') AND NOT json_type(json_extract(r, '$.categories.seo.score')) IN ('BIGINT','UBIGINT','DOUBLE')) OR ((json_extract(r, '$.categories.pwa.score') IS NOT NULL AND json_type(json_extract(r, '$.categories.pwa.score')) <> 'NULL') AND NOT json_type(json_extract(r, '$.categories.pwa.score')) IN ('BIGINT','UBIGINT','DOUBLE')))) AS non_numeric
FROM rows GROUP BY crawl_date, client
