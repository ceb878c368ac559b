WITH rows AS (
  SELECT page,
    lower(regexp_extract(CASE WHEN strpos(url, '://') > 0 THEN substr(url, strpos(url, '://') + 3) ELSE url END, '^([^/?#]*)', 1)) AS uh,
    lower(regexp_extract(CASE WHEN strpos(page, '://') > 0 THEN substr(page, strpos(page, '://') + 3) ELSE page END, '^([^/?#]*)', 1)) AS ph
  FROM response_bodies
  WHERE client = 'mobile' AND crawl_date = (SELECT max(crawl_date) FROM response_bodies WHERE client = 'mobile'))
SELECT page, count(*) AS responses, count(*) FILTER (WHERE uh <> ph) AS third_party,
  count(*) FILTER (WHERE uh <> ph) / count(*) AS share
FROM rows GROUP BY page
