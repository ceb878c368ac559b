{cohort},
pages AS (
  SELECT crawl_date || '_mobile' AS month, * FROM summary_pages
  WHERE client = 'mobile' AND crawl_date LIKE '%01' AND url IN (SELECT origin || '/' FROM cohort)),
long AS (
  SELECT month, 'HTML' AS resources, (bytesHtml) AS b, bytesTotal AS t FROM pages
  UNION ALL SELECT month, 'CSS' AS resources, (bytesCSS) AS b, bytesTotal AS t FROM pages
  UNION ALL SELECT month, 'JavaScript' AS resources, (bytesJS) AS b, bytesTotal AS t FROM pages
  UNION ALL SELECT month, 'Images' AS resources, (bytesImg) AS b, bytesTotal AS t FROM pages
  UNION ALL SELECT month, 'Fonts' AS resources, (bytesFont) AS b, bytesTotal AS t FROM pages
  UNION ALL SELECT month, 'Others' AS resources, (bytesHtmlDoc + bytesFlash + bytesJson + bytesOther) AS b, bytesTotal AS t FROM pages)
SELECT month, resources,
  CASE WHEN sum(t) FILTER (WHERE b IS NOT NULL AND t IS NOT NULL) <> 0
       THEN sum(b) FILTER (WHERE b IS NOT NULL AND t IS NOT NULL) / sum(t) FILTER (WHERE b IS NOT NULL AND t IS NOT NULL) END AS share
FROM long GROUP BY month, resources
