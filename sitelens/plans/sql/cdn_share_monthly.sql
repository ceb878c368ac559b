{cohort},
pages AS (
  SELECT crawl_date, cdn FROM summary_pages
  WHERE client = 'mobile' AND crawl_date LIKE '%01' AND url IN (SELECT origin || '/' FROM cohort)),
counts AS (SELECT crawl_date, cdn, count(*) AS pages FROM pages GROUP BY ALL)
SELECT crawl_date AS month, cdn, pages, pages / sum(pages) OVER (PARTITION BY crawl_date) AS share FROM counts
