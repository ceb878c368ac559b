WITH counts AS (
  SELECT country, yyyymm, origin, count(*) AS rows FROM field_visits GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country, yyyymm ORDER BY rows DESC, origin ASC) AS rank
  FROM counts)
SELECT country, yyyymm, CAST(rank AS INTEGER) AS rank, origin, rows FROM ranked WHERE rank <= 10
