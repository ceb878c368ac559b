SELECT crawl_date, client, category, count(DISTINCT app) AS apps, count(DISTINCT url) AS pages
FROM technologies WHERE category IS NOT NULL GROUP BY ALL
