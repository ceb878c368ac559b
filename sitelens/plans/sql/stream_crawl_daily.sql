SELECT CAST(started_at AT TIME ZONE 'UTC' AS DATE) AS day, client, count(*) AS pages, sum(bytesTotal) AS bytes
FROM summary_pages GROUP BY ALL
