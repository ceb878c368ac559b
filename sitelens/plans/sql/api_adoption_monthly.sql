{cohort},
crawls AS (SELECT DISTINCT crawl_date, client FROM response_bodies),
bodies AS (
  SELECT crawl_date, client, page, body FROM response_bodies
  WHERE rtrim(page, '/') IN (SELECT origin FROM cohort))
SELECT c.crawl_date, c.client, 'script_async' AS APIs, count(b.page) FILTER (WHERE regexp_matches(b.body, '^<script.*async')) AS websites FROM crawls c LEFT JOIN bodies b ON b.crawl_date = c.crawl_date AND b.client = c.client GROUP BY c.crawl_date, c.client
UNION ALL SELECT c.crawl_date, c.client, 'script_defer' AS APIs, count(b.page) FILTER (WHERE regexp_matches(b.body, '^<script.*defer')) AS websites FROM crawls c LEFT JOIN bodies b ON b.crawl_date = c.crawl_date AND b.client = c.client GROUP BY c.crawl_date, c.client
UNION ALL SELECT c.crawl_date, c.client, 'asset_preload' AS APIs, count(b.page) FILTER (WHERE regexp_matches(b.body, '^<link.*preload')) AS websites FROM crawls c LEFT JOIN bodies b ON b.crawl_date = c.crawl_date AND b.client = c.client GROUP BY c.crawl_date, c.client
UNION ALL SELECT c.crawl_date, c.client, 'asset_prefetch' AS APIs, count(b.page) FILTER (WHERE regexp_matches(b.body, '^<link.*prefetch')) AS websites FROM crawls c LEFT JOIN bodies b ON b.crawl_date = c.crawl_date AND b.client = c.client GROUP BY c.crawl_date, c.client
UNION ALL SELECT c.crawl_date, c.client, 'preconnect' AS APIs, count(b.page) FILTER (WHERE regexp_matches(b.body, '^<link.*preconnect')) AS websites FROM crawls c LEFT JOIN bodies b ON b.crawl_date = c.crawl_date AND b.client = c.client GROUP BY c.crawl_date, c.client
UNION ALL SELECT c.crawl_date, c.client, 'dns_preconnect' AS APIs, count(b.page) FILTER (WHERE regexp_matches(b.body, '^<link.*dns-prefetch')) AS websites FROM crawls c LEFT JOIN bodies b ON b.crawl_date = c.crawl_date AND b.client = c.client GROUP BY c.crawl_date, c.client
UNION ALL SELECT c.crawl_date, c.client, 'intersection_observer' AS APIs, count(b.page) FILTER (WHERE regexp_matches(b.body, '^IntersectionObserver')) AS websites FROM crawls c LEFT JOIN bodies b ON b.crawl_date = c.crawl_date AND b.client = c.client GROUP BY c.crawl_date, c.client
UNION ALL SELECT c.crawl_date, c.client, 'network_information' AS APIs, count(b.page) FILTER (WHERE regexp_matches(b.body, '^NetworkInformation.effectiveType')) AS websites FROM crawls c LEFT JOIN bodies b ON b.crawl_date = c.crawl_date AND b.client = c.client GROUP BY c.crawl_date, c.client
UNION ALL SELECT c.crawl_date, c.client, 'service_worker' AS APIs, count(b.page) FILTER (WHERE regexp_matches(b.body, '^navigator.serviceWorker.register')) AS websites FROM crawls c LEFT JOIN bodies b ON b.crawl_date = c.crawl_date AND b.client = c.client GROUP BY c.crawl_date, c.client
UNION ALL SELECT c.crawl_date, c.client, 'image_picture' AS APIs, count(b.page) FILTER (WHERE regexp_matches(b.body, '<picture>')) AS websites FROM crawls c LEFT JOIN bodies b ON b.crawl_date = c.crawl_date AND b.client = c.client GROUP BY c.crawl_date, c.client
UNION ALL SELECT c.crawl_date, c.client, 'image_srcset' AS APIs, count(b.page) FILTER (WHERE regexp_matches(b.body, 'srcset=')) AS websites FROM crawls c LEFT JOIN bodies b ON b.crawl_date = c.crawl_date AND b.client = c.client GROUP BY c.crawl_date, c.client
