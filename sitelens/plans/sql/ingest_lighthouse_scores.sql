WITH rows AS (
  SELECT crawl_date, client, url, fetched_at, CASE WHEN json_valid(report) AND json_type(report) = 'OBJECT' THEN report END AS r FROM lighthouse)
SELECT crawl_date, client, url, fetched_at,
  CASE WHEN json_type(json_extract(r, '$.categories.performance.score')) IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(CAST(json_extract(r, '$.categories.performance.score') AS VARCHAR) AS DOUBLE) END AS performance,
  CASE WHEN json_type(json_extract(r, '$.categories.accessibility.score')) IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(CAST(json_extract(r, '$.categories.accessibility.score') AS VARCHAR) AS DOUBLE) END AS accessibility,
  CASE WHEN json_type(json_extract(r, '$.categories."best-practices".score')) IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(CAST(json_extract(r, '$.categories."best-practices".score') AS VARCHAR) AS DOUBLE) END AS best_practices,
  CASE WHEN json_type(json_extract(r, '$.categories.seo.score')) IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(CAST(json_extract(r, '$.categories.seo.score') AS VARCHAR) AS DOUBLE) END AS seo,
  CASE WHEN json_type(json_extract(r, '$.categories.pwa.score')) IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(CAST(json_extract(r, '$.categories.pwa.score') AS VARCHAR) AS DOUBLE) END AS pwa,
  (json_extract(r, '$.categories.performance.score') IS NOT NULL AND json_type(json_extract(r, '$.categories.performance.score')) <> 'NULL') AND (json_extract(r, '$.categories.accessibility.score') IS NOT NULL AND json_type(json_extract(r, '$.categories.accessibility.score')) <> 'NULL') AND (json_extract(r, '$.categories."best-practices".score') IS NOT NULL AND json_type(json_extract(r, '$.categories."best-practices".score')) <> 'NULL') AND (json_extract(r, '$.categories.seo.score') IS NOT NULL AND json_type(json_extract(r, '$.categories.seo.score')) <> 'NULL') AND (json_extract(r, '$.categories.pwa.score') IS NOT NULL AND json_type(json_extract(r, '$.categories.pwa.score')) <> 'NULL') AS complete,
  coalesce((SELECT list_sort(list(e.key)) FROM json_each(json_extract(rows.r, '$.audits')) AS e
            WHERE json_type(json_extract(e.value, '$.score')) IN ('BIGINT','UBIGINT','DOUBLE')
              AND TRY_CAST(CAST(json_extract(e.value, '$.score') AS VARCHAR) AS DOUBLE) > 0), []::VARCHAR[]) AS passed_audits
FROM rows WHERE r IS NOT NULL
