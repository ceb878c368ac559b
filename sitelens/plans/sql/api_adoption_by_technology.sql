{cohort},
techs(app) AS (VALUES ('WordPress'), ('React'), ('PHP'), ('Vue.js'), ('Google AdSense'), ('AngularJS')),
names AS (SELECT 'origins' AS cohort UNION ALL SELECT replace(replace(lower(app), '.', '_'), ' ', '_') FROM techs),
members AS (
  SELECT 'origins' AS cohort, origin FROM cohort
  UNION
  SELECT DISTINCT replace(replace(lower(t.app), '.', '_'), ' ', '_'), c.origin
  FROM technologies t JOIN cohort c ON rtrim(t.url, '/') = c.origin
  WHERE t.crawl_date = (SELECT max(crawl_date) FROM lighthouse) AND t.app IN (SELECT app FROM techs)),
bodies AS (
  SELECT m.cohort, r.body FROM response_bodies r JOIN members m ON rtrim(r.page, '/') = m.origin
  WHERE r.client = 'mobile'
    AND r.crawl_date = (SELECT max(crawl_date) FROM response_bodies WHERE client = 'mobile'))
SELECT c.cohort, 'script_async' AS APIs, count(b.body) FILTER (WHERE regexp_matches(b.body, '^<script.*async')) AS websites FROM names c LEFT JOIN bodies b ON b.cohort = c.cohort GROUP BY c.cohort
UNION ALL SELECT c.cohort, 'script_defer' AS APIs, count(b.body) FILTER (WHERE regexp_matches(b.body, '^<script.*defer')) AS websites FROM names c LEFT JOIN bodies b ON b.cohort = c.cohort GROUP BY c.cohort
UNION ALL SELECT c.cohort, 'asset_preload' AS APIs, count(b.body) FILTER (WHERE regexp_matches(b.body, '^<link.*preload')) AS websites FROM names c LEFT JOIN bodies b ON b.cohort = c.cohort GROUP BY c.cohort
UNION ALL SELECT c.cohort, 'asset_prefetch' AS APIs, count(b.body) FILTER (WHERE regexp_matches(b.body, '^<link.*prefetch')) AS websites FROM names c LEFT JOIN bodies b ON b.cohort = c.cohort GROUP BY c.cohort
UNION ALL SELECT c.cohort, 'preconnect' AS APIs, count(b.body) FILTER (WHERE regexp_matches(b.body, '^<link.*preconnect')) AS websites FROM names c LEFT JOIN bodies b ON b.cohort = c.cohort GROUP BY c.cohort
UNION ALL SELECT c.cohort, 'dns_preconnect' AS APIs, count(b.body) FILTER (WHERE regexp_matches(b.body, '^<link.*dns-prefetch')) AS websites FROM names c LEFT JOIN bodies b ON b.cohort = c.cohort GROUP BY c.cohort
UNION ALL SELECT c.cohort, 'intersection_observer' AS APIs, count(b.body) FILTER (WHERE regexp_matches(b.body, '^IntersectionObserver')) AS websites FROM names c LEFT JOIN bodies b ON b.cohort = c.cohort GROUP BY c.cohort
UNION ALL SELECT c.cohort, 'network_information' AS APIs, count(b.body) FILTER (WHERE regexp_matches(b.body, '^NetworkInformation.effectiveType')) AS websites FROM names c LEFT JOIN bodies b ON b.cohort = c.cohort GROUP BY c.cohort
UNION ALL SELECT c.cohort, 'service_worker' AS APIs, count(b.body) FILTER (WHERE regexp_matches(b.body, '^navigator.serviceWorker.register')) AS websites FROM names c LEFT JOIN bodies b ON b.cohort = c.cohort GROUP BY c.cohort
UNION ALL SELECT c.cohort, 'image_picture' AS APIs, count(b.body) FILTER (WHERE regexp_matches(b.body, '<picture>')) AS websites FROM names c LEFT JOIN bodies b ON b.cohort = c.cohort GROUP BY c.cohort
UNION ALL SELECT c.cohort, 'image_srcset' AS APIs, count(b.body) FILTER (WHERE regexp_matches(b.body, 'srcset=')) AS websites FROM names c LEFT JOIN bodies b ON b.cohort = c.cohort GROUP BY c.cohort
