{cohort},
pages AS (
  SELECT substr(crawl_date, 6) || '_mobile' AS month, bytesTotal / 1024.0 AS kib
  FROM summary_pages
  WHERE client = 'mobile' AND crawl_date LIKE '2019\_%' ESCAPE '\' AND crawl_date LIKE '%01'
    AND url IN (SELECT origin || '/' FROM cohort)),
labels AS (SELECT 'Pct25th' AS percentile, 24 AS h
UNION ALL SELECT 'Median' AS percentile, 49 AS h
UNION ALL SELECT 'Pct75th' AS percentile, 74 AS h
UNION ALL SELECT 'Pct85th' AS percentile, 84 AS h
UNION ALL SELECT 'Pct95th' AS percentile, 94 AS h),
ranked AS (
  SELECT month, kib, row_number() OVER (PARTITION BY month ORDER BY kib) AS rn,
         count(kib) OVER (PARTITION BY month) AS n
  FROM pages WHERE kib IS NOT NULL)
SELECT g.month, l.percentile, r.kib AS weight
FROM (SELECT DISTINCT month FROM pages) g CROSS JOIN labels l
LEFT JOIN ranked r ON r.month = g.month AND r.rn = greatest(1, (l.h * r.n + 99) // 100)
