{cohort},
techs(app) AS (VALUES ('WordPress'), ('React'), ('PHP'), ('Vue.js'), ('Google AdSense'), ('AngularJS')),
names AS (SELECT 'origins' AS cohort UNION ALL SELECT replace(replace(lower(app), '.', '_'), ' ', '_') FROM techs),
members AS (
  SELECT 'origins' AS cohort, origin FROM cohort
  UNION
  SELECT DISTINCT replace(replace(lower(t.app), '.', '_'), ' ', '_'), c.origin
  FROM technologies t JOIN cohort c ON rtrim(t.url, '/') = c.origin
  WHERE t.crawl_date = (SELECT max(crawl_date) FROM lighthouse) AND t.app IN (SELECT app FROM techs)),
lab AS (
  SELECT m.cohort, l.crawl_date AS month, CASE WHEN json_valid(l.report) AND json_type(l.report) = 'OBJECT' THEN l.report END AS r
  FROM lighthouse l JOIN members m ON l.url = m.origin || '/'
  WHERE l.client = 'mobile' AND l.crawl_date LIKE '%01'),
lab_complete AS (SELECT * FROM lab WHERE r IS NOT NULL AND json_extract(r, '$.categories.performance.score') IS NOT NULL AND json_type(json_extract(r, '$.categories.performance.score')) <> 'NULL' AND json_extract(r, '$.categories.accessibility.score') IS NOT NULL AND json_type(json_extract(r, '$.categories.accessibility.score')) <> 'NULL' AND json_extract(r, '$.categories."best-practices".score') IS NOT NULL AND json_type(json_extract(r, '$.categories."best-practices".score')) <> 'NULL' AND json_extract(r, '$.categories.seo.score') IS NOT NULL AND json_type(json_extract(r, '$.categories.seo.score')) <> 'NULL' AND json_extract(r, '$.categories.pwa.score') IS NOT NULL AND json_type(json_extract(r, '$.categories.pwa.score')) <> 'NULL'),
lab_long AS (
  SELECT cohort, month, 'Performance' AS label, CASE WHEN json_type(json_extract(r, '$.categories.performance.score')) IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(CAST(CAST(json_extract(r, '$.categories.performance.score') AS VARCHAR) AS DECIMAL(28,9)) * 100 AS DOUBLE) END AS v FROM lab_complete
  UNION ALL SELECT cohort, month, 'Accessibility' AS label, CASE WHEN json_type(json_extract(r, '$.categories.accessibility.score')) IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(CAST(CAST(json_extract(r, '$.categories.accessibility.score') AS VARCHAR) AS DECIMAL(28,9)) * 100 AS DOUBLE) END AS v FROM lab_complete
  UNION ALL SELECT cohort, month, 'BestPractices' AS label, CASE WHEN json_type(json_extract(r, '$.categories."best-practices".score')) IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(CAST(CAST(json_extract(r, '$.categories."best-practices".score') AS VARCHAR) AS DECIMAL(28,9)) * 100 AS DOUBLE) END AS v FROM lab_complete
  UNION ALL SELECT cohort, month, 'SEO' AS label, CASE WHEN json_type(json_extract(r, '$.categories.seo.score')) IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(CAST(CAST(json_extract(r, '$.categories.seo.score') AS VARCHAR) AS DECIMAL(28,9)) * 100 AS DOUBLE) END AS v FROM lab_complete
  UNION ALL SELECT cohort, month, 'PWA' AS label, CASE WHEN json_type(json_extract(r, '$.categories.pwa.score')) IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(CAST(CAST(json_extract(r, '$.categories.pwa.score') AS VARCHAR) AS DECIMAL(28,9)) * 100 AS DOUBLE) END AS v FROM lab_complete),
lab_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cohort, month, label ORDER BY v) AS rn,
         count(v) OVER (PARTITION BY cohort, month, label) AS n FROM lab_long WHERE v IS NOT NULL),
r1 AS (
  SELECT 'lighthouse_monthly' AS report, g.cohort, g.month, g.label, r.v AS value
  FROM (SELECT DISTINCT cohort, month, label FROM lab_long) g
  LEFT JOIN lab_ranked r ON r.cohort = g.cohort AND r.month = g.month AND r.label = g.label
    AND r.rn = greatest(1, (49 * r.n + 99) // 100)),
r2 AS (
  SELECT 'efconn_monthly' AS report, m.cohort, f.yyyymm AS month, f.effective_connection_type.name AS label,
         CAST(count(f.effective_connection_type.name) AS DOUBLE) AS value
  FROM field_visits f JOIN members m ON f.origin = m.origin WHERE f.country = 'id'
  GROUP BY m.cohort, f.yyyymm, f.effective_connection_type.name),
fcp AS (
  SELECT m.cohort, s.yyyymm, count(DISTINCT s.origin) AS n, sum(fast_fcp) AS fast, sum(avg_fcp) AS avg,
         sum(slow_fcp) AS slow
  FROM metrics_summary s JOIN members m ON s.origin = m.origin GROUP BY m.cohort, s.yyyymm),
r3 AS (
  SELECT 'fcp_monthly' AS report, cohort, yyyymm AS month, 'fast' AS label, fast / n AS value FROM fcp
  UNION ALL SELECT 'fcp_monthly', cohort, yyyymm, 'avg', avg / n FROM fcp
  UNION ALL SELECT 'fcp_monthly', cohort, yyyymm, 'slow', slow / n FROM fcp),
home_pages AS (
  SELECT m.cohort, p.crawl_date || '_mobile' AS month, p.* EXCLUDE (crawl_date)
  , p.crawl_date FROM summary_pages p JOIN members m ON p.url = m.origin || '/'
  WHERE p.client = 'mobile' AND p.crawl_date LIKE '%01'),
pw_labels AS (SELECT 'Pct25th' AS label, 24 AS h
  UNION ALL SELECT 'Median' AS label, 49 AS h
  UNION ALL SELECT 'Pct75th' AS label, 74 AS h
  UNION ALL SELECT 'Pct85th' AS label, 84 AS h
  UNION ALL SELECT 'Pct95th' AS label, 94 AS h),
pw_vals AS (
  SELECT cohort, substr(crawl_date, 6) || '_mobile' AS month, bytesTotal / 1024.0 AS v FROM home_pages
  WHERE crawl_date LIKE '2019\_%' ESCAPE '\'),
pw_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cohort, month ORDER BY v) AS rn,
         count(v) OVER (PARTITION BY cohort, month) AS n FROM pw_vals WHERE v IS NOT NULL),
r4 AS (
  SELECT 'page_weight_monthly' AS report, g.cohort, g.month, l.label, r.v AS value
  FROM (SELECT DISTINCT cohort, month FROM pw_vals) g JOIN pw_labels l ON TRUE
  LEFT JOIN pw_ranked r ON r.cohort = g.cohort AND r.month = g.month AND r.rn = greatest(1, (l.h * r.n + 99) // 100)),
med_long AS (
  SELECT cohort, month, 'HTML' AS label, (bytesHtml) / 1024.0 AS v FROM home_pages
  UNION ALL SELECT cohort, month, 'CSS' AS label, (bytesCSS) / 1024.0 AS v FROM home_pages
  UNION ALL SELECT cohort, month, 'JavaScript' AS label, (bytesJS) / 1024.0 AS v FROM home_pages
  UNION ALL SELECT cohort, month, 'Images' AS label, (bytesImg) / 1024.0 AS v FROM home_pages
  UNION ALL SELECT cohort, month, 'Fonts' AS label, (bytesFont) / 1024.0 AS v FROM home_pages
  UNION ALL SELECT cohort, month, 'Others' AS label, (bytesHtmlDoc + bytesFlash + bytesJson + bytesOther) / 1024.0 AS v FROM home_pages),
med_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cohort, month, label ORDER BY v) AS rn,
         count(v) OVER (PARTITION BY cohort, month, label) AS n FROM med_long WHERE v IS NOT NULL),
r5 AS (
  SELECT 'page_weight_med_monthly' AS report, g.cohort, g.month, g.label, r.v AS value
  FROM (SELECT DISTINCT cohort, month, label FROM med_long) g
  LEFT JOIN med_ranked r ON r.cohort = g.cohort AND r.month = g.month AND r.label = g.label
    AND r.rn = greatest(1, (49 * r.n + 99) // 100)),
audit_rows AS (
  SELECT m.cohort, CASE WHEN json_valid(l.report) AND json_type(l.report) = 'OBJECT' THEN l.report END AS r
  FROM lighthouse l JOIN members m ON rtrim(l.url, '/') = m.origin
  WHERE l.client = 'mobile' AND l.crawl_date = (SELECT max(crawl_date) FROM lighthouse WHERE client = 'mobile')),
audits AS (
  SELECT n.cohort, 'first_contentful_paint' AS label, count(a.r) FILTER (WHERE coalesce(json_type(json_extract(a.r, '$.audits."first-contentful-paint".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(a.r, '$.audits."first-contentful-paint".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS v FROM names n LEFT JOIN audit_rows a ON a.cohort = n.cohort GROUP BY n.cohort
  UNION ALL SELECT n.cohort, 'first_meaningful_paint' AS label, count(a.r) FILTER (WHERE coalesce(json_type(json_extract(a.r, '$.audits."first-meaningful-paint".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(a.r, '$.audits."first-meaningful-paint".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS v FROM names n LEFT JOIN audit_rows a ON a.cohort = n.cohort GROUP BY n.cohort
  UNION ALL SELECT n.cohort, 'first_cpu_idle' AS label, count(a.r) FILTER (WHERE coalesce(json_type(json_extract(a.r, '$.audits."first-cpu-idle".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(a.r, '$.audits."first-cpu-idle".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS v FROM names n LEFT JOIN audit_rows a ON a.cohort = n.cohort GROUP BY n.cohort
  UNION ALL SELECT n.cohort, 'interactive' AS label, count(a.r) FILTER (WHERE coalesce(json_type(json_extract(a.r, '$.audits.interactive.score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(a.r, '$.audits.interactive.score') AS VARCHAR) AS DOUBLE) > 0, false)) AS v FROM names n LEFT JOIN audit_rows a ON a.cohort = n.cohort GROUP BY n.cohort
  UNION ALL SELECT n.cohort, 'speed_index' AS label, count(a.r) FILTER (WHERE coalesce(json_type(json_extract(a.r, '$.audits."speed-index".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(a.r, '$.audits."speed-index".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS v FROM names n LEFT JOIN audit_rows a ON a.cohort = n.cohort GROUP BY n.cohort
  UNION ALL SELECT n.cohort, 'estimated_input_latency' AS label, count(a.r) FILTER (WHERE coalesce(json_type(json_extract(a.r, '$.audits."estimated-input-latency".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(a.r, '$.audits."estimated-input-latency".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS v FROM names n LEFT JOIN audit_rows a ON a.cohort = n.cohort GROUP BY n.cohort
  UNION ALL SELECT n.cohort, 'service_worker' AS label, count(a.r) FILTER (WHERE coalesce(json_type(json_extract(a.r, '$.audits."service-worker".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(a.r, '$.audits."service-worker".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS v FROM names n LEFT JOIN audit_rows a ON a.cohort = n.cohort GROUP BY n.cohort
  UNION ALL SELECT n.cohort, 'work_offline' AS label, count(a.r) FILTER (WHERE coalesce(json_type(json_extract(a.r, '$.audits."works-offline".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(a.r, '$.audits."works-offline".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS v FROM names n LEFT JOIN audit_rows a ON a.cohort = n.cohort GROUP BY n.cohort
  UNION ALL SELECT n.cohort, 'without_javascript' AS label, count(a.r) FILTER (WHERE coalesce(json_type(json_extract(a.r, '$.audits."without-javascript".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(a.r, '$.audits."without-javascript".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS v FROM names n LEFT JOIN audit_rows a ON a.cohort = n.cohort GROUP BY n.cohort
  UNION ALL SELECT n.cohort, 'is_on_https' AS label, count(a.r) FILTER (WHERE coalesce(json_type(json_extract(a.r, '$.audits."is-on-https".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(a.r, '$.audits."is-on-https".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS v FROM names n LEFT JOIN audit_rows a ON a.cohort = n.cohort GROUP BY n.cohort
  UNION ALL SELECT n.cohort, 'redirect_http' AS label, count(a.r) FILTER (WHERE coalesce(json_type(json_extract(a.r, '$.audits."redirects-http".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(a.r, '$.audits."redirects-http".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS v FROM names n LEFT JOIN audit_rows a ON a.cohort = n.cohort GROUP BY n.cohort
  UNION ALL SELECT n.cohort, 'load_fast_enough_for_pwa' AS label, count(a.r) FILTER (WHERE coalesce(json_type(json_extract(a.r, '$.audits."load-fast-enough-for-pwa".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(a.r, '$.audits."load-fast-enough-for-pwa".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS v FROM names n LEFT JOIN audit_rows a ON a.cohort = n.cohort GROUP BY n.cohort
  UNION ALL SELECT n.cohort, 'webapp_install_banner' AS label, count(a.r) FILTER (WHERE coalesce(json_type(json_extract(a.r, '$.audits."webapp-install-banner".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(a.r, '$.audits."webapp-install-banner".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS v FROM names n LEFT JOIN audit_rows a ON a.cohort = n.cohort GROUP BY n.cohort
  UNION ALL SELECT n.cohort, 'splash_screen' AS label, count(a.r) FILTER (WHERE coalesce(json_type(json_extract(a.r, '$.audits."splash-screen".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(a.r, '$.audits."splash-screen".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS v FROM names n LEFT JOIN audit_rows a ON a.cohort = n.cohort GROUP BY n.cohort
  UNION ALL SELECT n.cohort, 'themed_omnibox' AS label, count(a.r) FILTER (WHERE coalesce(json_type(json_extract(a.r, '$.audits."themed-omnibox".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(a.r, '$.audits."themed-omnibox".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS v FROM names n LEFT JOIN audit_rows a ON a.cohort = n.cohort GROUP BY n.cohort
  UNION ALL SELECT n.cohort, 'viewport' AS label, count(a.r) FILTER (WHERE coalesce(json_type(json_extract(a.r, '$.audits.viewport.score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(a.r, '$.audits.viewport.score') AS VARCHAR) AS DOUBLE) > 0, false)) AS v FROM names n LEFT JOIN audit_rows a ON a.cohort = n.cohort GROUP BY n.cohort
  UNION ALL SELECT n.cohort, 'appcache_manifest' AS label, count(a.r) FILTER (WHERE coalesce(json_type(json_extract(a.r, '$.audits."appcache-manifest".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(a.r, '$.audits."appcache-manifest".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS v FROM names n LEFT JOIN audit_rows a ON a.cohort = n.cohort GROUP BY n.cohort
  UNION ALL SELECT n.cohort, 'no_websql' AS label, count(a.r) FILTER (WHERE coalesce(json_type(json_extract(a.r, '$.audits."no-websql".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(a.r, '$.audits."no-websql".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS v FROM names n LEFT JOIN audit_rows a ON a.cohort = n.cohort GROUP BY n.cohort
  UNION ALL SELECT n.cohort, 'uses_http2' AS label, count(a.r) FILTER (WHERE coalesce(json_type(json_extract(a.r, '$.audits."uses-http2".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(a.r, '$.audits."uses-http2".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS v FROM names n LEFT JOIN audit_rows a ON a.cohort = n.cohort GROUP BY n.cohort
  UNION ALL SELECT n.cohort, 'uses_passive_event_listeners' AS label, count(a.r) FILTER (WHERE coalesce(json_type(json_extract(a.r, '$.audits."uses-passive-event-listeners".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(a.r, '$.audits."uses-passive-event-listeners".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS v FROM names n LEFT JOIN audit_rows a ON a.cohort = n.cohort GROUP BY n.cohort
  UNION ALL SELECT n.cohort, 'no_mutation_events' AS label, count(a.r) FILTER (WHERE coalesce(json_type(json_extract(a.r, '$.audits."no-mutation-events".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(a.r, '$.audits."no-mutation-events".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS v FROM names n LEFT JOIN audit_rows a ON a.cohort = n.cohort GROUP BY n.cohort
  UNION ALL SELECT n.cohort, 'no_document_write' AS label, count(a.r) FILTER (WHERE coalesce(json_type(json_extract(a.r, '$.audits."no-document-write".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(a.r, '$.audits."no-document-write".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS v FROM names n LEFT JOIN audit_rows a ON a.cohort = n.cohort GROUP BY n.cohort
  UNION ALL SELECT n.cohort, 'geolocation_on_start' AS label, count(a.r) FILTER (WHERE coalesce(json_type(json_extract(a.r, '$.audits."geolocation-on-start".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(a.r, '$.audits."geolocation-on-start".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS v FROM names n LEFT JOIN audit_rows a ON a.cohort = n.cohort GROUP BY n.cohort
  UNION ALL SELECT n.cohort, 'no_vulnerable_libraries' AS label, count(a.r) FILTER (WHERE coalesce(json_type(json_extract(a.r, '$.audits."no-vulnerable-libraries".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(a.r, '$.audits."no-vulnerable-libraries".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS v FROM names n LEFT JOIN audit_rows a ON a.cohort = n.cohort GROUP BY n.cohort
  UNION ALL SELECT n.cohort, 'notification_on_start' AS label, count(a.r) FILTER (WHERE coalesce(json_type(json_extract(a.r, '$.audits."notification-on-start".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(a.r, '$.audits."notification-on-start".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS v FROM names n LEFT JOIN audit_rows a ON a.cohort = n.cohort GROUP BY n.cohort
  UNION ALL SELECT n.cohort, 'deprecations' AS label, count(a.r) FILTER (WHERE coalesce(json_type(json_extract(a.r, '$.audits.deprecations.score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(a.r, '$.audits.deprecations.score') AS VARCHAR) AS DOUBLE) > 0, false)) AS v FROM names n LEFT JOIN audit_rows a ON a.cohort = n.cohort GROUP BY n.cohort
  UNION ALL SELECT n.cohort, 'manifest_short_name_length' AS label, count(a.r) FILTER (WHERE coalesce(json_type(json_extract(a.r, '$.audits."manifest-short-name-length".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(a.r, '$.audits."manifest-short-name-length".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS v FROM names n LEFT JOIN audit_rows a ON a.cohort = n.cohort GROUP BY n.cohort
  UNION ALL SELECT n.cohort, 'password_inputs_can_be_pasted_into' AS label, count(a.r) FILTER (WHERE coalesce(json_type(json_extract(a.r, '$.audits."password-inputs-can-be-pasted-into".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(a.r, '$.audits."password-inputs-can-be-pasted-into".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS v FROM names n LEFT JOIN audit_rows a ON a.cohort = n.cohort GROUP BY n.cohort
  UNION ALL SELECT n.cohort, 'errors_in_console' AS label, count(a.r) FILTER (WHERE coalesce(json_type(json_extract(a.r, '$.audits."errors-in-console".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(a.r, '$.audits."errors-in-console".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS v FROM names n LEFT JOIN audit_rows a ON a.cohort = n.cohort GROUP BY n.cohort
  UNION ALL SELECT n.cohort, 'uses_responsive_images' AS label, count(a.r) FILTER (WHERE coalesce(json_type(json_extract(a.r, '$.audits."uses-responsive-images".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(a.r, '$.audits."uses-responsive-images".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS v FROM names n LEFT JOIN audit_rows a ON a.cohort = n.cohort GROUP BY n.cohort
  UNION ALL SELECT n.cohort, 'uses_webp' AS label, count(a.r) FILTER (WHERE coalesce(json_type(json_extract(a.r, '$.audits."uses-webp-images".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(a.r, '$.audits."uses-webp-images".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS v FROM names n LEFT JOIN audit_rows a ON a.cohort = n.cohort GROUP BY n.cohort
  UNION ALL SELECT n.cohort, 'offscreen_images' AS label, count(a.r) FILTER (WHERE coalesce(json_type(json_extract(a.r, '$.audits."offscreen-images".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(a.r, '$.audits."offscreen-images".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS v FROM names n LEFT JOIN audit_rows a ON a.cohort = n.cohort GROUP BY n.cohort
  UNION ALL SELECT n.cohort, 'image_aspect_ratio' AS label, count(a.r) FILTER (WHERE coalesce(json_type(json_extract(a.r, '$.audits."image-aspect-ratio".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(a.r, '$.audits."image-aspect-ratio".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS v FROM names n LEFT JOIN audit_rows a ON a.cohort = n.cohort GROUP BY n.cohort),
r6 AS (SELECT 'lighthouse_audits' AS report, cohort, CAST(NULL AS VARCHAR) AS month, label, CAST(v AS DOUBLE) AS value FROM audits)
SELECT * FROM r1 UNION ALL SELECT * FROM r2 UNION ALL SELECT * FROM r3 UNION ALL SELECT * FROM r4
UNION ALL SELECT * FROM r5 UNION ALL SELECT * FROM r6
