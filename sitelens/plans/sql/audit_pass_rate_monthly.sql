{cohort},
rows AS (
  SELECT crawl_date AS month, CASE WHEN json_valid(report) AND json_type(report) = 'OBJECT' THEN report END AS r FROM lighthouse
  WHERE client = 'mobile' AND crawl_date LIKE '%01' AND rtrim(url, '/') IN (SELECT origin FROM cohort)),
agg AS (
  SELECT month, count(*) AS pages,
    count(*) FILTER (WHERE coalesce(json_type(json_extract(r, '$.audits."first-contentful-paint".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."first-contentful-paint".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "first_contentful_paint",
    count(*) FILTER (WHERE coalesce(json_type(json_extract(r, '$.audits."first-meaningful-paint".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."first-meaningful-paint".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "first_meaningful_paint",
    count(*) FILTER (WHERE coalesce(json_type(json_extract(r, '$.audits."first-cpu-idle".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."first-cpu-idle".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "first_cpu_idle",
    count(*) FILTER (WHERE coalesce(json_type(json_extract(r, '$.audits.interactive.score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits.interactive.score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "interactive",
    count(*) FILTER (WHERE coalesce(json_type(json_extract(r, '$.audits."speed-index".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."speed-index".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "speed_index",
    count(*) FILTER (WHERE coalesce(json_type(json_extract(r, '$.audits."estimated-input-latency".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."estimated-input-latency".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "estimated_input_latency",
    count(*) FILTER (WHERE coalesce(json_type(json_extract(r, '$.audits."service-worker".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."service-worker".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "service_worker",
    count(*) FILTER (WHERE coalesce(json_type(json_extract(r, '$.audits."works-offline".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."works-offline".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "work_offline",
    count(*) FILTER (WHERE coalesce(json_type(json_extract(r, '$.audits."without-javascript".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."without-javascript".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "without_javascript",
    count(*) FILTER (WHERE coalesce(json_type(json_extract(r, '$.audits."is-on-https".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."is-on-https".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "is_on_https",
    count(*) FILTER (WHERE coalesce(json_type(json_extract(r, '$.audits."redirects-http".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."redirects-http".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "redirect_http",
    count(*) FILTER (WHERE coalesce(json_type(json_extract(r, '$.audits."load-fast-enough-for-pwa".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."load-fast-enough-for-pwa".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "load_fast_enough_for_pwa",
    count(*) FILTER (WHERE coalesce(json_type(json_extract(r, '$.audits."webapp-install-banner".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."webapp-install-banner".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "webapp_install_banner",
    count(*) FILTER (WHERE coalesce(json_type(json_extract(r, '$.audits."splash-screen".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."splash-screen".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "splash_screen",
    count(*) FILTER (WHERE coalesce(json_type(json_extract(r, '$.audits."themed-omnibox".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."themed-omnibox".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "themed_omnibox",
    count(*) FILTER (WHERE coalesce(json_type(json_extract(r, '$.audits.viewport.score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits.viewport.score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "viewport",
    count(*) FILTER (WHERE coalesce(json_type(json_extract(r, '$.audits."appcache-manifest".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."appcache-manifest".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "appcache_manifest",
    count(*) FILTER (WHERE coalesce(json_type(json_extract(r, '$.audits."no-websql".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."no-websql".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "no_websql",
    count(*) FILTER (WHERE coalesce(json_type(json_extract(r, '$.audits."uses-http2".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."uses-http2".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "uses_http2",
    count(*) FILTER (WHERE coalesce(json_type(json_extract(r, '$.audits."uses-passive-event-listeners".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."uses-passive-event-listeners".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "uses_passive_event_listeners",
    count(*) FILTER (WHERE coalesce(json_type(json_extract(r, '$.audits."no-mutation-events".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."no-mutation-events".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "no_mutation_events",
    count(*) FILTER (WHERE coalesce(json_type(json_extract(r, '$.audits."no-document-write".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."no-document-write".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "no_document_write",
    count(*) FILTER (WHERE coalesce(json_type(json_extract(r, '$.audits."geolocation-on-start".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."geolocation-on-start".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "geolocation_on_start",
    count(*) FILTER (WHERE coalesce(json_type(json_extract(r, '$.audits."no-vulnerable-libraries".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."no-vulnerable-libraries".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "no_vulnerable_libraries",
    count(*) FILTER (WHERE coalesce(json_type(json_extract(r, '$.audits."notification-on-start".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."notification-on-start".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "notification_on_start",
    count(*) FILTER (WHERE coalesce(json_type(json_extract(r, '$.audits.deprecations.score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits.deprecations.score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "deprecations",
    count(*) FILTER (WHERE coalesce(json_type(json_extract(r, '$.audits."manifest-short-name-length".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."manifest-short-name-length".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "manifest_short_name_length",
    count(*) FILTER (WHERE coalesce(json_type(json_extract(r, '$.audits."password-inputs-can-be-pasted-into".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."password-inputs-can-be-pasted-into".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "password_inputs_can_be_pasted_into",
    count(*) FILTER (WHERE coalesce(json_type(json_extract(r, '$.audits."errors-in-console".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."errors-in-console".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "errors_in_console",
    count(*) FILTER (WHERE coalesce(json_type(json_extract(r, '$.audits."uses-responsive-images".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."uses-responsive-images".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "uses_responsive_images",
    count(*) FILTER (WHERE coalesce(json_type(json_extract(r, '$.audits."uses-webp-images".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."uses-webp-images".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "uses_webp",
    count(*) FILTER (WHERE coalesce(json_type(json_extract(r, '$.audits."offscreen-images".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."offscreen-images".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "offscreen_images",
    count(*) FILTER (WHERE coalesce(json_type(json_extract(r, '$.audits."image-aspect-ratio".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."image-aspect-ratio".score') AS VARCHAR) AS DOUBLE) > 0, false)) AS "image_aspect_ratio"
  FROM rows GROUP BY month)
SELECT month, 'first_contentful_paint' AS audit, pages, "first_contentful_paint" AS passed, "first_contentful_paint" / pages AS rate FROM agg
UNION ALL SELECT month, 'first_meaningful_paint' AS audit, pages, "first_meaningful_paint" AS passed, "first_meaningful_paint" / pages AS rate FROM agg
UNION ALL SELECT month, 'first_cpu_idle' AS audit, pages, "first_cpu_idle" AS passed, "first_cpu_idle" / pages AS rate FROM agg
UNION ALL SELECT month, 'interactive' AS audit, pages, "interactive" AS passed, "interactive" / pages AS rate FROM agg
UNION ALL SELECT month, 'speed_index' AS audit, pages, "speed_index" AS passed, "speed_index" / pages AS rate FROM agg
UNION ALL SELECT month, 'estimated_input_latency' AS audit, pages, "estimated_input_latency" AS passed, "estimated_input_latency" / pages AS rate FROM agg
UNION ALL SELECT month, 'service_worker' AS audit, pages, "service_worker" AS passed, "service_worker" / pages AS rate FROM agg
UNION ALL SELECT month, 'work_offline' AS audit, pages, "work_offline" AS passed, "work_offline" / pages AS rate FROM agg
UNION ALL SELECT month, 'without_javascript' AS audit, pages, "without_javascript" AS passed, "without_javascript" / pages AS rate FROM agg
UNION ALL SELECT month, 'is_on_https' AS audit, pages, "is_on_https" AS passed, "is_on_https" / pages AS rate FROM agg
UNION ALL SELECT month, 'redirect_http' AS audit, pages, "redirect_http" AS passed, "redirect_http" / pages AS rate FROM agg
UNION ALL SELECT month, 'load_fast_enough_for_pwa' AS audit, pages, "load_fast_enough_for_pwa" AS passed, "load_fast_enough_for_pwa" / pages AS rate FROM agg
UNION ALL SELECT month, 'webapp_install_banner' AS audit, pages, "webapp_install_banner" AS passed, "webapp_install_banner" / pages AS rate FROM agg
UNION ALL SELECT month, 'splash_screen' AS audit, pages, "splash_screen" AS passed, "splash_screen" / pages AS rate FROM agg
UNION ALL SELECT month, 'themed_omnibox' AS audit, pages, "themed_omnibox" AS passed, "themed_omnibox" / pages AS rate FROM agg
UNION ALL SELECT month, 'viewport' AS audit, pages, "viewport" AS passed, "viewport" / pages AS rate FROM agg
UNION ALL SELECT month, 'appcache_manifest' AS audit, pages, "appcache_manifest" AS passed, "appcache_manifest" / pages AS rate FROM agg
UNION ALL SELECT month, 'no_websql' AS audit, pages, "no_websql" AS passed, "no_websql" / pages AS rate FROM agg
UNION ALL SELECT month, 'uses_http2' AS audit, pages, "uses_http2" AS passed, "uses_http2" / pages AS rate FROM agg
UNION ALL SELECT month, 'uses_passive_event_listeners' AS audit, pages, "uses_passive_event_listeners" AS passed, "uses_passive_event_listeners" / pages AS rate FROM agg
UNION ALL SELECT month, 'no_mutation_events' AS audit, pages, "no_mutation_events" AS passed, "no_mutation_events" / pages AS rate FROM agg
UNION ALL SELECT month, 'no_document_write' AS audit, pages, "no_document_write" AS passed, "no_document_write" / pages AS rate FROM agg
UNION ALL SELECT month, 'geolocation_on_start' AS audit, pages, "geolocation_on_start" AS passed, "geolocation_on_start" / pages AS rate FROM agg
UNION ALL SELECT month, 'no_vulnerable_libraries' AS audit, pages, "no_vulnerable_libraries" AS passed, "no_vulnerable_libraries" / pages AS rate FROM agg
UNION ALL SELECT month, 'notification_on_start' AS audit, pages, "notification_on_start" AS passed, "notification_on_start" / pages AS rate FROM agg
UNION ALL SELECT month, 'deprecations' AS audit, pages, "deprecations" AS passed, "deprecations" / pages AS rate FROM agg
UNION ALL SELECT month, 'manifest_short_name_length' AS audit, pages, "manifest_short_name_length" AS passed, "manifest_short_name_length" / pages AS rate FROM agg
UNION ALL SELECT month, 'password_inputs_can_be_pasted_into' AS audit, pages, "password_inputs_can_be_pasted_into" AS passed, "password_inputs_can_be_pasted_into" / pages AS rate FROM agg
UNION ALL SELECT month, 'errors_in_console' AS audit, pages, "errors_in_console" AS passed, "errors_in_console" / pages AS rate FROM agg
UNION ALL SELECT month, 'uses_responsive_images' AS audit, pages, "uses_responsive_images" AS passed, "uses_responsive_images" / pages AS rate FROM agg
UNION ALL SELECT month, 'uses_webp' AS audit, pages, "uses_webp" AS passed, "uses_webp" / pages AS rate FROM agg
UNION ALL SELECT month, 'offscreen_images' AS audit, pages, "offscreen_images" AS passed, "offscreen_images" / pages AS rate FROM agg
UNION ALL SELECT month, 'image_aspect_ratio' AS audit, pages, "image_aspect_ratio" AS passed, "image_aspect_ratio" / pages AS rate FROM agg
