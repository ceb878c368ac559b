WITH rows AS (
  SELECT CASE WHEN json_valid(report) AND json_type(report) = 'OBJECT' THEN report END AS r FROM lighthouse
  WHERE client = 'mobile' AND crawl_date = (SELECT max(crawl_date) FROM lighthouse WHERE client = 'mobile')),
s2 AS (
  SELECT e.key AS k, json_extract(e.value, '$.score') AS s
  FROM rows, json_each(json_extract(rows.r, '$.audits')) AS e
  WHERE rows.r IS NOT NULL AND json_type(json_extract(rows.r, '$.audits')) = 'OBJECT')
SELECT k AS audit_id, count(*) AS reports,
  count(*) FILTER (WHERE json_type(s) IN ('BIGINT','UBIGINT','DOUBLE')) AS scored,
  count(*) FILTER (WHERE json_type(s) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(s AS VARCHAR) AS DOUBLE) > 0) AS passed
FROM s2 GROUP BY k
