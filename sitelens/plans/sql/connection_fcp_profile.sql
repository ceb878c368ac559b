WITH bins AS (
  SELECT country, yyyymm, effective_connection_type.name AS name,
    first_contentful_paint IS NOT NULL
      AND len(list_filter(first_contentful_paint, lambda b: b.start = 0)) > 0
      AND len(list_filter(first_contentful_paint, lambda b: b.start = 1000)) > 0
      AND len(list_filter(first_contentful_paint, lambda b: b.start = 3000)) > 0
      AND len(list_filter(first_contentful_paint, lambda b: b.start = 6000)) > 0 AS usable,
    list_sum(list_transform(list_filter(first_contentful_paint, lambda b: b.start = 0), lambda b: coalesce(b.density, 0.0))) AS d0,
    list_sum(list_transform(list_filter(first_contentful_paint, lambda b: b.start = 6000), lambda b: coalesce(b.density, 0.0))) AS d3
  FROM field_visits)
SELECT country, yyyymm, name, count(*) FILTER (WHERE usable) AS rows,
       avg(d0) FILTER (WHERE usable) AS fast_share, avg(d3) FILTER (WHERE usable) AS slow_share
FROM bins GROUP BY ALL HAVING count(*) FILTER (WHERE usable) > 0
