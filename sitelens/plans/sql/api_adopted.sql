{cohort},
bodies AS (
  SELECT body FROM response_bodies
  WHERE client = 'mobile'
    AND crawl_date = (SELECT max(crawl_date) FROM response_bodies WHERE client = 'mobile')
    AND rtrim(page, '/') IN (SELECT origin FROM cohort))
SELECT 'script_async' AS APIs, count(*) FILTER (WHERE regexp_matches(body, '^<script.*async')) AS websites FROM bodies
UNION ALL SELECT 'script_defer' AS APIs, count(*) FILTER (WHERE regexp_matches(body, '^<script.*defer')) AS websites FROM bodies
UNION ALL SELECT 'asset_preload' AS APIs, count(*) FILTER (WHERE regexp_matches(body, '^<link.*preload')) AS websites FROM bodies
UNION ALL SELECT 'asset_prefetch' AS APIs, count(*) FILTER (WHERE regexp_matches(body, '^<link.*prefetch')) AS websites FROM bodies
UNION ALL SELECT 'preconnect' AS APIs, count(*) FILTER (WHERE regexp_matches(body, '^<link.*preconnect')) AS websites FROM bodies
UNION ALL SELECT 'dns_preconnect' AS APIs, count(*) FILTER (WHERE regexp_matches(body, '^<link.*dns-prefetch')) AS websites FROM bodies
UNION ALL SELECT 'intersection_observer' AS APIs, count(*) FILTER (WHERE regexp_matches(body, '^IntersectionObserver')) AS websites FROM bodies
UNION ALL SELECT 'network_information' AS APIs, count(*) FILTER (WHERE regexp_matches(body, '^NetworkInformation.effectiveType')) AS websites FROM bodies
UNION ALL SELECT 'service_worker' AS APIs, count(*) FILTER (WHERE regexp_matches(body, '^navigator.serviceWorker.register')) AS websites FROM bodies
UNION ALL SELECT 'image_picture' AS APIs, count(*) FILTER (WHERE regexp_matches(body, '<picture>')) AS websites FROM bodies
UNION ALL SELECT 'image_srcset' AS APIs, count(*) FILTER (WHERE regexp_matches(body, 'srcset=')) AS websites FROM bodies
