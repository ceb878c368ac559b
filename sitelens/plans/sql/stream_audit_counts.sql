{cohort},
rows AS (
  SELECT crawl_date, CASE WHEN json_valid(report) AND json_type(report) = 'OBJECT' THEN report END AS r FROM lighthouse
  WHERE client = 'mobile' AND rtrim(url, '/') IN (SELECT origin FROM cohort)
    AND epoch_us(fetched_at) < epoch_us(strptime(crawl_date, '%Y_%m_%d')::TIMESTAMP) + 30 * 86400 * 1000000::BIGINT),
agg AS (
  SELECT crawl_date, count(*) AS pages,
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
  FROM rows GROUP BY crawl_date)
SELECT crawl_date, 'first_contentful_paint' AS audit, pages, "first_contentful_paint" AS count FROM agg
UNION ALL SELECT crawl_date, 'first_meaningful_paint' AS audit, pages, "first_meaningful_paint" AS count FROM agg
UNION ALL SELECT crawl_date, 'first_cpu_idle' AS audit, pages, "first_cpu_idle" AS count FROM agg
UNION ALL SELECT crawl_date, 'interactive' AS audit, pages, "interactive" AS count FROM agg
UNION ALL SELECT crawl_date, 'speed_index' AS audit, pages, "speed_index" AS count FROM agg
UNION ALL SELECT crawl_date, 'estimated_input_latency' AS audit, pages, "estimated_input_latency" AS count FROM agg
UNION ALL SELECT crawl_date, 'service_worker' AS audit, pages, "service_worker" AS count FROM agg
UNION ALL SELECT crawl_date, 'work_offline' AS audit, pages, "work_offline" AS count FROM agg
UNION ALL SELECT crawl_date, 'without_javascript' AS audit, pages, "without_javascript" AS count FROM agg
UNION ALL SELECT crawl_date, 'is_on_https' AS audit, pages, "is_on_https" AS count FROM agg
UNION ALL SELECT crawl_date, 'redirect_http' AS audit, pages, "redirect_http" AS count FROM agg
UNION ALL SELECT crawl_date, 'load_fast_enough_for_pwa' AS audit, pages, "load_fast_enough_for_pwa" AS count FROM agg
UNION ALL SELECT crawl_date, 'webapp_install_banner' AS audit, pages, "webapp_install_banner" AS count FROM agg
UNION ALL SELECT crawl_date, 'splash_screen' AS audit, pages, "splash_screen" AS count FROM agg
UNION ALL SELECT crawl_date, 'themed_omnibox' AS audit, pages, "themed_omnibox" AS count FROM agg
UNION ALL SELECT crawl_date, 'viewport' AS audit, pages, "viewport" AS count FROM agg
UNION ALL SELECT crawl_date, 'appcache_manifest' AS audit, pages, "appcache_manifest" AS count FROM agg
UNION ALL SELECT crawl_date, 'no_websql' AS audit, pages, "no_websql" AS count FROM agg
UNION ALL SELECT crawl_date, 'uses_http2' AS audit, pages, "uses_http2" AS count FROM agg
UNION ALL SELECT crawl_date, 'uses_passive_event_listeners' AS audit, pages, "uses_passive_event_listeners" AS count FROM agg
UNION ALL SELECT crawl_date, 'no_mutation_events' AS audit, pages, "no_mutation_events" AS count FROM agg
UNION ALL SELECT crawl_date, 'no_document_write' AS audit, pages, "no_document_write" AS count FROM agg
UNION ALL SELECT crawl_date, 'geolocation_on_start' AS audit, pages, "geolocation_on_start" AS count FROM agg
UNION ALL SELECT crawl_date, 'no_vulnerable_libraries' AS audit, pages, "no_vulnerable_libraries" AS count FROM agg
UNION ALL SELECT crawl_date, 'notification_on_start' AS audit, pages, "notification_on_start" AS count FROM agg
UNION ALL SELECT crawl_date, 'deprecations' AS audit, pages, "deprecations" AS count FROM agg
UNION ALL SELECT crawl_date, 'manifest_short_name_length' AS audit, pages, "manifest_short_name_length" AS count FROM agg
UNION ALL SELECT crawl_date, 'password_inputs_can_be_pasted_into' AS audit, pages, "password_inputs_can_be_pasted_into" AS count FROM agg
UNION ALL SELECT crawl_date, 'errors_in_console' AS audit, pages, "errors_in_console" AS count FROM agg
UNION ALL SELECT crawl_date, 'uses_responsive_images' AS audit, pages, "uses_responsive_images" AS count FROM agg
UNION ALL SELECT crawl_date, 'uses_webp' AS audit, pages, "uses_webp" AS count FROM agg
UNION ALL SELECT crawl_date, 'offscreen_images' AS audit, pages, "offscreen_images" AS count FROM agg
UNION ALL SELECT crawl_date, 'image_aspect_ratio' AS audit, pages, "image_aspect_ratio" AS count FROM agg
