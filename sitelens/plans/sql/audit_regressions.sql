{cohort},
crawls AS (
  SELECT crawl_date, row_number() OVER (ORDER BY crawl_date DESC) AS k
  FROM (SELECT DISTINCT crawl_date FROM lighthouse WHERE client = 'mobile' AND crawl_date LIKE '%01')),
rows AS (
  SELECT c.k, rtrim(l.url, '/') AS origin, CASE WHEN json_valid(l.report) AND json_type(l.report) = 'OBJECT' THEN l.report END AS r
  FROM lighthouse l JOIN crawls c ON c.crawl_date = l.crawl_date AND c.k <= 2
  WHERE l.client = 'mobile' AND rtrim(l.url, '/') IN (SELECT origin FROM cohort)),
per AS (
  SELECT k, origin,
    bool_or(coalesce(json_type(json_extract(r, '$.audits."first-contentful-paint".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."first-contentful-paint".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "first_contentful_paint",
    bool_or(coalesce(json_type(json_extract(r, '$.audits."first-meaningful-paint".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."first-meaningful-paint".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "first_meaningful_paint",
    bool_or(coalesce(json_type(json_extract(r, '$.audits."first-cpu-idle".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."first-cpu-idle".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "first_cpu_idle",
    bool_or(coalesce(json_type(json_extract(r, '$.audits.interactive.score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits.interactive.score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "interactive",
    bool_or(coalesce(json_type(json_extract(r, '$.audits."speed-index".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."speed-index".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "speed_index",
    bool_or(coalesce(json_type(json_extract(r, '$.audits."estimated-input-latency".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."estimated-input-latency".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "estimated_input_latency",
    bool_or(coalesce(json_type(json_extract(r, '$.audits."service-worker".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."service-worker".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "service_worker",
    bool_or(coalesce(json_type(json_extract(r, '$.audits."works-offline".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."works-offline".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "work_offline",
    bool_or(coalesce(json_type(json_extract(r, '$.audits."without-javascript".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."without-javascript".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "without_javascript",
    bool_or(coalesce(json_type(json_extract(r, '$.audits."is-on-https".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."is-on-https".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "is_on_https",
    bool_or(coalesce(json_type(json_extract(r, '$.audits."redirects-http".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."redirects-http".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "redirect_http",
    bool_or(coalesce(json_type(json_extract(r, '$.audits."load-fast-enough-for-pwa".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."load-fast-enough-for-pwa".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "load_fast_enough_for_pwa",
    bool_or(coalesce(json_type(json_extract(r, '$.audits."webapp-install-banner".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."webapp-install-banner".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "webapp_install_banner",
    bool_or(coalesce(json_type(json_extract(r, '$.audits."splash-screen".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."splash-screen".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "splash_screen",
    bool_or(coalesce(json_type(json_extract(r, '$.audits."themed-omnibox".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."themed-omnibox".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "themed_omnibox",
    bool_or(coalesce(json_type(json_extract(r, '$.audits.viewport.score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits.viewport.score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "viewport",
    bool_or(coalesce(json_type(json_extract(r, '$.audits."appcache-manifest".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."appcache-manifest".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "appcache_manifest",
    bool_or(coalesce(json_type(json_extract(r, '$.audits."no-websql".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."no-websql".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "no_websql",
    bool_or(coalesce(json_type(json_extract(r, '$.audits."uses-http2".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."uses-http2".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "uses_http2",
    bool_or(coalesce(json_type(json_extract(r, '$.audits."uses-passive-event-listeners".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."uses-passive-event-listeners".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "uses_passive_event_listeners",
    bool_or(coalesce(json_type(json_extract(r, '$.audits."no-mutation-events".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."no-mutation-events".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "no_mutation_events",
    bool_or(coalesce(json_type(json_extract(r, '$.audits."no-document-write".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."no-document-write".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "no_document_write",
    bool_or(coalesce(json_type(json_extract(r, '$.audits."geolocation-on-start".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."geolocation-on-start".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "geolocation_on_start",
    bool_or(coalesce(json_type(json_extract(r, '$.audits."no-vulnerable-libraries".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."no-vulnerable-libraries".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "no_vulnerable_libraries",
    bool_or(coalesce(json_type(json_extract(r, '$.audits."notification-on-start".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."notification-on-start".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "notification_on_start",
    bool_or(coalesce(json_type(json_extract(r, '$.audits.deprecations.score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits.deprecations.score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "deprecations",
    bool_or(coalesce(json_type(json_extract(r, '$.audits."manifest-short-name-length".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."manifest-short-name-length".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "manifest_short_name_length",
    bool_or(coalesce(json_type(json_extract(r, '$.audits."password-inputs-can-be-pasted-into".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."password-inputs-can-be-pasted-into".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "password_inputs_can_be_pasted_into",
    bool_or(coalesce(json_type(json_extract(r, '$.audits."errors-in-console".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."errors-in-console".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "errors_in_console",
    bool_or(coalesce(json_type(json_extract(r, '$.audits."uses-responsive-images".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."uses-responsive-images".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "uses_responsive_images",
    bool_or(coalesce(json_type(json_extract(r, '$.audits."uses-webp-images".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."uses-webp-images".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "uses_webp",
    bool_or(coalesce(json_type(json_extract(r, '$.audits."offscreen-images".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."offscreen-images".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "offscreen_images",
    bool_or(coalesce(json_type(json_extract(r, '$.audits."image-aspect-ratio".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."image-aspect-ratio".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "image_aspect_ratio"
  FROM rows GROUP BY k, origin)
SELECT b.origin, 'first_contentful_paint' AS audit FROM per b JOIN per a ON a.origin = b.origin AND b.k = 2 AND a.k = 1 WHERE b."first_contentful_paint" AND NOT a."first_contentful_paint"
UNION ALL SELECT b.origin, 'first_meaningful_paint' AS audit FROM per b JOIN per a ON a.origin = b.origin AND b.k = 2 AND a.k = 1 WHERE b."first_meaningful_paint" AND NOT a."first_meaningful_paint"
UNION ALL SELECT b.origin, 'first_cpu_idle' AS audit FROM per b JOIN per a ON a.origin = b.origin AND b.k = 2 AND a.k = 1 WHERE b."first_cpu_idle" AND NOT a."first_cpu_idle"
UNION ALL SELECT b.origin, 'interactive' AS audit FROM per b JOIN per a ON a.origin = b.origin AND b.k = 2 AND a.k = 1 WHERE b."interactive" AND NOT a."interactive"
UNION ALL SELECT b.origin, 'speed_index' AS audit FROM per b JOIN per a ON a.origin = b.origin AND b.k = 2 AND a.k = 1 WHERE b."speed_index" AND NOT a."speed_index"
UNION ALL SELECT b.origin, 'estimated_input_latency' AS audit FROM per b JOIN per a ON a.origin = b.origin AND b.k = 2 AND a.k = 1 WHERE b."estimated_input_latency" AND NOT a."estimated_input_latency"
UNION ALL SELECT b.origin, 'service_worker' AS audit FROM per b JOIN per a ON a.origin = b.origin AND b.k = 2 AND a.k = 1 WHERE b."service_worker" AND NOT a."service_worker"
UNION ALL SELECT b.origin, 'work_offline' AS audit FROM per b JOIN per a ON a.origin = b.origin AND b.k = 2 AND a.k = 1 WHERE b."work_offline" AND NOT a."work_offline"
UNION ALL SELECT b.origin, 'without_javascript' AS audit FROM per b JOIN per a ON a.origin = b.origin AND b.k = 2 AND a.k = 1 WHERE b."without_javascript" AND NOT a."without_javascript"
UNION ALL SELECT b.origin, 'is_on_https' AS audit FROM per b JOIN per a ON a.origin = b.origin AND b.k = 2 AND a.k = 1 WHERE b."is_on_https" AND NOT a."is_on_https"
UNION ALL SELECT b.origin, 'redirect_http' AS audit FROM per b JOIN per a ON a.origin = b.origin AND b.k = 2 AND a.k = 1 WHERE b."redirect_http" AND NOT a."redirect_http"
UNION ALL SELECT b.origin, 'load_fast_enough_for_pwa' AS audit FROM per b JOIN per a ON a.origin = b.origin AND b.k = 2 AND a.k = 1 WHERE b."load_fast_enough_for_pwa" AND NOT a."load_fast_enough_for_pwa"
UNION ALL SELECT b.origin, 'webapp_install_banner' AS audit FROM per b JOIN per a ON a.origin = b.origin AND b.k = 2 AND a.k = 1 WHERE b."webapp_install_banner" AND NOT a."webapp_install_banner"
UNION ALL SELECT b.origin, 'splash_screen' AS audit FROM per b JOIN per a ON a.origin = b.origin AND b.k = 2 AND a.k = 1 WHERE b."splash_screen" AND NOT a."splash_screen"
UNION ALL SELECT b.origin, 'themed_omnibox' AS audit FROM per b JOIN per a ON a.origin = b.origin AND b.k = 2 AND a.k = 1 WHERE b."themed_omnibox" AND NOT a."themed_omnibox"
UNION ALL SELECT b.origin, 'viewport' AS audit FROM per b JOIN per a ON a.origin = b.origin AND b.k = 2 AND a.k = 1 WHERE b."viewport" AND NOT a."viewport"
UNION ALL SELECT b.origin, 'appcache_manifest' AS audit FROM per b JOIN per a ON a.origin = b.origin AND b.k = 2 AND a.k = 1 WHERE b."appcache_manifest" AND NOT a."appcache_manifest"
UNION ALL SELECT b.origin, 'no_websql' AS audit FROM per b JOIN per a ON a.origin = b.origin AND b.k = 2 AND a.k = 1 WHERE b."no_websql" AND NOT a."no_websql"
UNION ALL SELECT b.origin, 'uses_http2' AS audit FROM per b JOIN per a ON a.origin = b.origin AND b.k = 2 AND a.k = 1 WHERE b."uses_http2" AND NOT a."uses_http2"
UNION ALL SELECT b.origin, 'uses_passive_event_listeners' AS audit FROM per b JOIN per a ON a.origin = b.origin AND b.k = 2 AND a.k = 1 WHERE b."uses_passive_event_listeners" AND NOT a."uses_passive_event_listeners"
UNION ALL SELECT b.origin, 'no_mutation_events' AS audit FROM per b JOIN per a ON a.origin = b.origin AND b.k = 2 AND a.k = 1 WHERE b."no_mutation_events" AND NOT a."no_mutation_events"
UNION ALL SELECT b.origin, 'no_document_write' AS audit FROM per b JOIN per a ON a.origin = b.origin AND b.k = 2 AND a.k = 1 WHERE b."no_document_write" AND NOT a."no_document_write"
UNION ALL SELECT b.origin, 'geolocation_on_start' AS audit FROM per b JOIN per a ON a.origin = b.origin AND b.k = 2 AND a.k = 1 WHERE b."geolocation_on_start" AND NOT a."geolocation_on_start"
UNION ALL SELECT b.origin, 'no_vulnerable_libraries' AS audit FROM per b JOIN per a ON a.origin = b.origin AND b.k = 2 AND a.k = 1 WHERE b."no_vulnerable_libraries" AND NOT a."no_vulnerable_libraries"
UNION ALL SELECT b.origin, 'notification_on_start' AS audit FROM per b JOIN per a ON a.origin = b.origin AND b.k = 2 AND a.k = 1 WHERE b."notification_on_start" AND NOT a."notification_on_start"
UNION ALL SELECT b.origin, 'deprecations' AS audit FROM per b JOIN per a ON a.origin = b.origin AND b.k = 2 AND a.k = 1 WHERE b."deprecations" AND NOT a."deprecations"
UNION ALL SELECT b.origin, 'manifest_short_name_length' AS audit FROM per b JOIN per a ON a.origin = b.origin AND b.k = 2 AND a.k = 1 WHERE b."manifest_short_name_length" AND NOT a."manifest_short_name_length"
UNION ALL SELECT b.origin, 'password_inputs_can_be_pasted_into' AS audit FROM per b JOIN per a ON a.origin = b.origin AND b.k = 2 AND a.k = 1 WHERE b."password_inputs_can_be_pasted_into" AND NOT a."password_inputs_can_be_pasted_into"
UNION ALL SELECT b.origin, 'errors_in_console' AS audit FROM per b JOIN per a ON a.origin = b.origin AND b.k = 2 AND a.k = 1 WHERE b."errors_in_console" AND NOT a."errors_in_console"
UNION ALL SELECT b.origin, 'uses_responsive_images' AS audit FROM per b JOIN per a ON a.origin = b.origin AND b.k = 2 AND a.k = 1 WHERE b."uses_responsive_images" AND NOT a."uses_responsive_images"
UNION ALL SELECT b.origin, 'uses_webp' AS audit FROM per b JOIN per a ON a.origin = b.origin AND b.k = 2 AND a.k = 1 WHERE b."uses_webp" AND NOT a."uses_webp"
UNION ALL SELECT b.origin, 'offscreen_images' AS audit FROM per b JOIN per a ON a.origin = b.origin AND b.k = 2 AND a.k = 1 WHERE b."offscreen_images" AND NOT a."offscreen_images"
UNION ALL SELECT b.origin, 'image_aspect_ratio' AS audit FROM per b JOIN per a ON a.origin = b.origin AND b.k = 2 AND a.k = 1 WHERE b."image_aspect_ratio" AND NOT a."image_aspect_ratio"
