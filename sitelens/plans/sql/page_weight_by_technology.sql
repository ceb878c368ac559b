{cohort},
members AS (
  SELECT DISTINCT replace(replace(lower(t.app), '.', '_'), ' ', '_') AS cohort, c.origin
  FROM technologies t JOIN cohort c ON rtrim(t.url, '/') = c.origin
  WHERE t.crawl_date = (SELECT max(crawl_date) FROM lighthouse)
    AND t.app IN ('WordPress', 'React', 'PHP', 'Vue.js', 'Google AdSense', 'AngularJS')),
pages AS (
  SELECT m.cohort, p.crawl_date || '_mobile' AS month, p.bytesTotal / 1024.0 AS kib
  FROM summary_pages p JOIN members m ON p.url = m.origin || '/'
  WHERE p.client = 'mobile' AND p.crawl_date LIKE '%01'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cohort, month ORDER BY kib NULLS LAST) AS rn,
         count(kib) OVER (PARTITION BY cohort, month) AS n
  FROM pages)
SELECT cohort, month, count(*) AS pages, max(CASE WHEN rn = (49 * n + 99) // 100 THEN kib END) AS weight
FROM ranked GROUP BY cohort, month
