WITH bins AS (
  SELECT country, yyyymm, origin,
    first_contentful_paint IS NOT NULL
      AND len(list_filter(first_contentful_paint, lambda b: b.start = 0)) > 0
      AND len(list_filter(first_contentful_paint, lambda b: b.start = 1000)) > 0
      AND len(list_filter(first_contentful_paint, lambda b: b.start = 3000)) > 0
      AND len(list_filter(first_contentful_paint, lambda b: b.start = 6000)) > 0 AS usable,
    list_sum(list_transform(list_filter(first_contentful_paint, lambda b: b.start = 0), lambda b: coalesce(b.density, 0.0))) AS d0,
    list_sum(list_transform(list_filter(first_contentful_paint, lambda b: b.start = 1000), lambda b: coalesce(b.density, 0.0))) AS d1,
    list_sum(list_transform(list_filter(first_contentful_paint, lambda b: b.start = 3000), lambda b: coalesce(b.density, 0.0))) AS d2,
    list_sum(list_transform(list_filter(first_contentful_paint, lambda b: b.start = 6000), lambda b: coalesce(b.density, 0.0))) AS d3
  FROM field_visits),
m AS (
  SELECT country, yyyymm, origin, count(*) FILTER (WHERE usable) AS rows,
    avg(d0) FILTER (WHERE usable) AS m0, avg(d1) FILTER (WHERE usable) AS m1,
    avg(d2) FILTER (WHERE usable) AS m2, avg(d3) FILTER (WHERE usable) AS m3
  FROM bins GROUP BY ALL HAVING count(*) FILTER (WHERE usable) > 0),
q AS (SELECT *, m0 + m1 + m2 + m3 AS t FROM m)
SELECT country, yyyymm, origin, rows,
  CASE WHEN t > 0 THEN
    CASE WHEN m0 / t >= 0.75 THEN 1000.0 * (0.75 / (m0 / t))
         WHEN m0 / t + m1 / t >= 0.75 THEN 1000.0 + 2000.0 * ((0.75 - m0 / t) / (m1 / t))
         WHEN m0 / t + m1 / t + m2 / t >= 0.75 THEN 3000.0 + 3000.0 * ((0.75 - (m0 / t + m1 / t)) / (m2 / t))
         ELSE 6000.0 END END AS p75_ms
FROM q
