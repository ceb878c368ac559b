WITH r AS (
  SELECT crawl_date, client, pageid, url, bytesTotal,
    row_number() OVER (PARTITION BY crawl_date, client ORDER BY bytesTotal DESC, pageid ASC) AS rank
  FROM summary_pages WHERE bytesTotal IS NOT NULL)
SELECT crawl_date, client, CAST(rank AS INTEGER) AS rank, pageid, url, bytesTotal FROM r WHERE rank <= 10
