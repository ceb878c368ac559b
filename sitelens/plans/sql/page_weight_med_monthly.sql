{cohort},
pages AS (
  SELECT crawl_date || '_mobile' AS month, *
  FROM summary_pages
  WHERE client = 'mobile' AND crawl_date LIKE '%01' AND url IN (SELECT origin || '/' FROM cohort)),
long AS (
  SELECT month, 'HTML' AS resources, (bytesHtml) / 1024.0 AS kib FROM pages
  UNION ALL SELECT month, 'CSS' AS resources, (bytesCSS) / 1024.0 AS kib FROM pages
  UNION ALL SELECT month, 'JavaScript' AS resources, (bytesJS) / 1024.0 AS kib FROM pages
  UNION ALL SELECT month, 'Images' AS resources, (bytesImg) / 1024.0 AS kib FROM pages
  UNION ALL SELECT month, 'Fonts' AS resources, (bytesFont) / 1024.0 AS kib FROM pages
  UNION ALL SELECT month, 'Others' AS resources, (bytesHtmlDoc + bytesFlash + bytesJson + bytesOther) / 1024.0 AS kib FROM pages),
ranked AS (
  SELECT month, resources, kib,
         row_number() OVER (PARTITION BY month, resources ORDER BY kib) AS rn,
         count(kib) OVER (PARTITION BY month, resources) AS n
  FROM long WHERE kib IS NOT NULL)
SELECT g.month, g.resources, r.kib AS weight
FROM (SELECT DISTINCT month, resources FROM long) g
LEFT JOIN ranked r ON r.month = g.month AND r.resources = g.resources
  AND r.rn = greatest(1, (49 * r.n + 99) // 100)
