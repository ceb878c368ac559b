WITH c AS (
SELECT 'field_visits' AS table_name, (SELECT count(*) FROM field_visits) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM field_visits)) AS distinct_rows
UNION ALL SELECT 'country_summary', (SELECT count(*) FROM country_summary),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM country_summary))
UNION ALL SELECT 'metrics_summary', (SELECT count(*) FROM metrics_summary),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM metrics_summary))
UNION ALL SELECT 'lighthouse', (SELECT count(*) FROM lighthouse),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM lighthouse))
UNION ALL SELECT 'summary_pages', (SELECT count(*) FROM summary_pages),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM summary_pages))
UNION ALL SELECT 'technologies', (SELECT count(*) FROM technologies),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM technologies))
UNION ALL SELECT 'response_bodies', (SELECT count(*) FROM response_bodies),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM response_bodies)))
SELECT table_name, rows, distinct_rows, rows - distinct_rows AS repeated FROM c
