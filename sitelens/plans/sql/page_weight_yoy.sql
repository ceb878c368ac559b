{cohort},
pages AS (
  SELECT crawl_date, bytesTotal / 1024.0 AS kib FROM summary_pages
  WHERE client = 'mobile' AND crawl_date LIKE '%01' AND (crawl_date LIKE '2018%' OR crawl_date LIKE '2019%')
    AND url IN (SELECT origin || '/' FROM cohort)),
ranked AS (
  SELECT crawl_date, kib, row_number() OVER (PARTITION BY crawl_date ORDER BY kib) AS rn,
         count(kib) OVER (PARTITION BY crawl_date) AS n FROM pages WHERE kib IS NOT NULL),
med AS (
  SELECT g.crawl_date, r.kib AS median FROM (SELECT DISTINCT crawl_date FROM pages) g
  LEFT JOIN ranked r ON r.crawl_date = g.crawl_date AND r.rn = greatest(1, (49 * r.n + 99) // 100)),
w AS (
  SELECT substr(crawl_date, 6, 2) AS month,
    count(*) FILTER (WHERE crawl_date LIKE '2018%') AS a, count(*) FILTER (WHERE crawl_date LIKE '2019%') AS b,
    max(median) FILTER (WHERE crawl_date LIKE '2018%') AS median_2018,
    max(median) FILTER (WHERE crawl_date LIKE '2019%') AS median_2019
  FROM med GROUP BY 1)
SELECT month, median_2018, median_2019,
  CASE WHEN median_2018 <> 0 THEN median_2019 / median_2018 END AS growth
FROM w WHERE a > 0 AND b > 0
