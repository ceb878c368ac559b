{cohort},
rows AS (
  SELECT crawl_date, client, body, rtrim(page, '/') IN (SELECT origin FROM cohort) AS member
  FROM response_bodies
  WHERE epoch_us(fetched_at) < epoch_us(strptime(crawl_date, '%Y_%m_%d')::TIMESTAMP) + 30 * 86400 * 1000000::BIGINT)
SELECT crawl_date, client, 'script_async' AS APIs, count(*) FILTER (WHERE member AND regexp_matches(body, '^<script.*async')) AS websites FROM rows GROUP BY crawl_date, client
UNION ALL SELECT crawl_date, client, 'script_defer' AS APIs, count(*) FILTER (WHERE member AND regexp_matches(body, '^<script.*defer')) AS websites FROM rows GROUP BY crawl_date, client
UNION ALL SELECT crawl_date, client, 'asset_preload' AS APIs, count(*) FILTER (WHERE member AND regexp_matches(body, '^<link.*preload')) AS websites FROM rows GROUP BY crawl_date, client
UNION ALL SELECT crawl_date, client, 'asset_prefetch' AS APIs, count(*) FILTER (WHERE member AND regexp_matches(body, '^<link.*prefetch')) AS websites FROM rows GROUP BY crawl_date, client
UNION ALL SELECT crawl_date, client, 'preconnect' AS APIs, count(*) FILTER (WHERE member AND regexp_matches(body, '^<link.*preconnect')) AS websites FROM rows GROUP BY crawl_date, client
UNION ALL SELECT crawl_date, client, 'dns_preconnect' AS APIs, count(*) FILTER (WHERE member AND regexp_matches(body, '^<link.*dns-prefetch')) AS websites FROM rows GROUP BY crawl_date, client
UNION ALL SELECT crawl_date, client, 'intersection_observer' AS APIs, count(*) FILTER (WHERE member AND regexp_matches(body, '^IntersectionObserver')) AS websites FROM rows GROUP BY crawl_date, client
UNION ALL SELECT crawl_date, client, 'network_information' AS APIs, count(*) FILTER (WHERE member AND regexp_matches(body, '^NetworkInformation.effectiveType')) AS websites FROM rows GROUP BY crawl_date, client
UNION ALL SELECT crawl_date, client, 'service_worker' AS APIs, count(*) FILTER (WHERE member AND regexp_matches(body, '^navigator.serviceWorker.register')) AS websites FROM rows GROUP BY crawl_date, client
UNION ALL SELECT crawl_date, client, 'image_picture' AS APIs, count(*) FILTER (WHERE member AND regexp_matches(body, '<picture>')) AS websites FROM rows GROUP BY crawl_date, client
UNION ALL SELECT crawl_date, client, 'image_srcset' AS APIs, count(*) FILTER (WHERE member AND regexp_matches(body, 'srcset=')) AS websites FROM rows GROUP BY crawl_date, client
