WITH c AS (
SELECT 'lighthouse' AS table_name, crawl_date, client, count(*) AS rows,
  count(*) FILTER (WHERE epoch_us(fetched_at) < epoch_us(strptime(crawl_date, '%Y_%m_%d')::TIMESTAMP)) AS early,
  count(*) FILTER (WHERE epoch_us(fetched_at) >= epoch_us(strptime(crawl_date, '%Y_%m_%d')::TIMESTAMP) + 30 * 86400 * 1000000::BIGINT) AS late
FROM lighthouse GROUP BY crawl_date, client
UNION ALL
SELECT 'summary_pages' AS table_name, crawl_date, client, count(*) AS rows,
  count(*) FILTER (WHERE epoch_us(started_at) < epoch_us(strptime(crawl_date, '%Y_%m_%d')::TIMESTAMP)) AS early,
  count(*) FILTER (WHERE epoch_us(started_at) >= epoch_us(strptime(crawl_date, '%Y_%m_%d')::TIMESTAMP) + 30 * 86400 * 1000000::BIGINT) AS late
FROM summary_pages GROUP BY crawl_date, client
UNION ALL
SELECT 'response_bodies' AS table_name, crawl_date, client, count(*) AS rows,
  count(*) FILTER (WHERE epoch_us(fetched_at) < epoch_us(strptime(crawl_date, '%Y_%m_%d')::TIMESTAMP)) AS early,
  count(*) FILTER (WHERE epoch_us(fetched_at) >= epoch_us(strptime(crawl_date, '%Y_%m_%d')::TIMESTAMP) + 30 * 86400 * 1000000::BIGINT) AS late
FROM response_bodies GROUP BY crawl_date, client)
SELECT table_name, crawl_date, client, rows, early, late, rows - early - late AS on_time FROM c
