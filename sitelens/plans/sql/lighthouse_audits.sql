{cohort},
ok AS (
  SELECT CASE WHEN json_valid(report) AND json_type(report) = 'OBJECT' THEN report END AS r
  FROM lighthouse
  WHERE client = 'mobile'
    AND crawl_date = (SELECT max(crawl_date) FROM lighthouse WHERE client = 'mobile')
    AND rtrim(url, '/') IN (SELECT origin FROM cohort))
SELECT 'first_contentful_paint' AS audit, count(*) FILTER (WHERE json_type(json_extract(r, '$.audits."first-contentful-paint".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."first-contentful-paint".score') AS VARCHAR) AS DOUBLE) > 0) AS count FROM ok
UNION ALL SELECT 'first_meaningful_paint' AS audit, count(*) FILTER (WHERE json_type(json_extract(r, '$.audits."first-meaningful-paint".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."first-meaningful-paint".score') AS VARCHAR) AS DOUBLE) > 0) AS count FROM ok
UNION ALL SELECT 'first_cpu_idle' AS audit, count(*) FILTER (WHERE json_type(json_extract(r, '$.audits."first-cpu-idle".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."first-cpu-idle".score') AS VARCHAR) AS DOUBLE) > 0) AS count FROM ok
UNION ALL SELECT 'interactive' AS audit, count(*) FILTER (WHERE json_type(json_extract(r, '$.audits.interactive.score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits.interactive.score') AS VARCHAR) AS DOUBLE) > 0) AS count FROM ok
UNION ALL SELECT 'speed_index' AS audit, count(*) FILTER (WHERE json_type(json_extract(r, '$.audits."speed-index".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."speed-index".score') AS VARCHAR) AS DOUBLE) > 0) AS count FROM ok
UNION ALL SELECT 'estimated_input_latency' AS audit, count(*) FILTER (WHERE json_type(json_extract(r, '$.audits."estimated-input-latency".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."estimated-input-latency".score') AS VARCHAR) AS DOUBLE) > 0) AS count FROM ok
UNION ALL SELECT 'service_worker' AS audit, count(*) FILTER (WHERE json_type(json_extract(r, '$.audits."service-worker".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."service-worker".score') AS VARCHAR) AS DOUBLE) > 0) AS count FROM ok
UNION ALL SELECT 'work_offline' AS audit, count(*) FILTER (WHERE json_type(json_extract(r, '$.audits."works-offline".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."works-offline".score') AS VARCHAR) AS DOUBLE) > 0) AS count FROM ok
UNION ALL SELECT 'without_javascript' AS audit, count(*) FILTER (WHERE json_type(json_extract(r, '$.audits."without-javascript".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."without-javascript".score') AS VARCHAR) AS DOUBLE) > 0) AS count FROM ok
UNION ALL SELECT 'is_on_https' AS audit, count(*) FILTER (WHERE json_type(json_extract(r, '$.audits."is-on-https".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."is-on-https".score') AS VARCHAR) AS DOUBLE) > 0) AS count FROM ok
UNION ALL SELECT 'redirect_http' AS audit, count(*) FILTER (WHERE json_type(json_extract(r, '$.audits."redirects-http".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."redirects-http".score') AS VARCHAR) AS DOUBLE) > 0) AS count FROM ok
UNION ALL SELECT 'load_fast_enough_for_pwa' AS audit, count(*) FILTER (WHERE json_type(json_extract(r, '$.audits."load-fast-enough-for-pwa".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."load-fast-enough-for-pwa".score') AS VARCHAR) AS DOUBLE) > 0) AS count FROM ok
UNION ALL SELECT 'webapp_install_banner' AS audit, count(*) FILTER (WHERE json_type(json_extract(r, '$.audits."webapp-install-banner".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."webapp-install-banner".score') AS VARCHAR) AS DOUBLE) > 0) AS count FROM ok
UNION ALL SELECT 'splash_screen' AS audit, count(*) FILTER (WHERE json_type(json_extract(r, '$.audits."splash-screen".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."splash-screen".score') AS VARCHAR) AS DOUBLE) > 0) AS count FROM ok
UNION ALL SELECT 'themed_omnibox' AS audit, count(*) FILTER (WHERE json_type(json_extract(r, '$.audits."themed-omnibox".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."themed-omnibox".score') AS VARCHAR) AS DOUBLE) > 0) AS count FROM ok
UNION ALL SELECT 'viewport' AS audit, count(*) FILTER (WHERE json_type(json_extract(r, '$.audits.viewport.score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits.viewport.score') AS VARCHAR) AS DOUBLE) > 0) AS count FROM ok
UNION ALL SELECT 'appcache_manifest' AS audit, count(*) FILTER (WHERE json_type(json_extract(r, '$.audits."appcache-manifest".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."appcache-manifest".score') AS VARCHAR) AS DOUBLE) > 0) AS count FROM ok
UNION ALL SELECT 'no_websql' AS audit, count(*) FILTER (WHERE json_type(json_extract(r, '$.audits."no-websql".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."no-websql".score') AS VARCHAR) AS DOUBLE) > 0) AS count FROM ok
UNION ALL SELECT 'uses_http2' AS audit, count(*) FILTER (WHERE json_type(json_extract(r, '$.audits."uses-http2".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."uses-http2".score') AS VARCHAR) AS DOUBLE) > 0) AS count FROM ok
UNION ALL SELECT 'uses_passive_event_listeners' AS audit, count(*) FILTER (WHERE json_type(json_extract(r, '$.audits."uses-passive-event-listeners".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."uses-passive-event-listeners".score') AS VARCHAR) AS DOUBLE) > 0) AS count FROM ok
UNION ALL SELECT 'no_mutation_events' AS audit, count(*) FILTER (WHERE json_type(json_extract(r, '$.audits."no-mutation-events".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."no-mutation-events".score') AS VARCHAR) AS DOUBLE) > 0) AS count FROM ok
UNION ALL SELECT 'no_document_write' AS audit, count(*) FILTER (WHERE json_type(json_extract(r, '$.audits."no-document-write".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."no-document-write".score') AS VARCHAR) AS DOUBLE) > 0) AS count FROM ok
UNION ALL SELECT 'geolocation_on_start' AS audit, count(*) FILTER (WHERE json_type(json_extract(r, '$.audits."geolocation-on-start".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."geolocation-on-start".score') AS VARCHAR) AS DOUBLE) > 0) AS count FROM ok
UNION ALL SELECT 'no_vulnerable_libraries' AS audit, count(*) FILTER (WHERE json_type(json_extract(r, '$.audits."no-vulnerable-libraries".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."no-vulnerable-libraries".score') AS VARCHAR) AS DOUBLE) > 0) AS count FROM ok
UNION ALL SELECT 'notification_on_start' AS audit, count(*) FILTER (WHERE json_type(json_extract(r, '$.audits."notification-on-start".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."notification-on-start".score') AS VARCHAR) AS DOUBLE) > 0) AS count FROM ok
UNION ALL SELECT 'deprecations' AS audit, count(*) FILTER (WHERE json_type(json_extract(r, '$.audits.deprecations.score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits.deprecations.score') AS VARCHAR) AS DOUBLE) > 0) AS count FROM ok
UNION ALL SELECT 'manifest_short_name_length' AS audit, count(*) FILTER (WHERE json_type(json_extract(r, '$.audits."manifest-short-name-length".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."manifest-short-name-length".score') AS VARCHAR) AS DOUBLE) > 0) AS count FROM ok
UNION ALL SELECT 'password_inputs_can_be_pasted_into' AS audit, count(*) FILTER (WHERE json_type(json_extract(r, '$.audits."password-inputs-can-be-pasted-into".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."password-inputs-can-be-pasted-into".score') AS VARCHAR) AS DOUBLE) > 0) AS count FROM ok
UNION ALL SELECT 'errors_in_console' AS audit, count(*) FILTER (WHERE json_type(json_extract(r, '$.audits."errors-in-console".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."errors-in-console".score') AS VARCHAR) AS DOUBLE) > 0) AS count FROM ok
UNION ALL SELECT 'uses_responsive_images' AS audit, count(*) FILTER (WHERE json_type(json_extract(r, '$.audits."uses-responsive-images".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."uses-responsive-images".score') AS VARCHAR) AS DOUBLE) > 0) AS count FROM ok
UNION ALL SELECT 'uses_webp' AS audit, count(*) FILTER (WHERE json_type(json_extract(r, '$.audits."uses-webp-images".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."uses-webp-images".score') AS VARCHAR) AS DOUBLE) > 0) AS count FROM ok
UNION ALL SELECT 'offscreen_images' AS audit, count(*) FILTER (WHERE json_type(json_extract(r, '$.audits."offscreen-images".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."offscreen-images".score') AS VARCHAR) AS DOUBLE) > 0) AS count FROM ok
UNION ALL SELECT 'image_aspect_ratio' AS audit, count(*) FILTER (WHERE json_type(json_extract(r, '$.audits."image-aspect-ratio".score')) IN ('BIGINT','UBIGINT','DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.audits."image-aspect-ratio".score') AS VARCHAR) AS DOUBLE) > 0) AS count FROM ok
