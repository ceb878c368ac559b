SELECT country, origin, min(yyyymm) AS first_month, max(yyyymm) AS last_month,
       count(DISTINCT yyyymm) AS months, count(*) AS rows
FROM field_visits GROUP BY country, origin
