WITH seen AS (SELECT DISTINCT yyyymm, country, origin FROM field_visits),
listed AS (SELECT DISTINCT yyyymm, country, origin FROM country_summary WHERE country IS NOT NULL),
appear AS (SELECT yyyymm, origin, count(country) AS n FROM country_summary GROUP BY yyyymm, origin),
spread AS (SELECT yyyymm, origin, count(*) AS n FROM seen GROUP BY yyyymm, origin),
facts AS (
  SELECT yyyymm, country, s.origin IS NOT NULL AS is_seen, l.origin IS NOT NULL AS is_listed,
    p.n AS countries, coalesce(a.n, 0) AS appearances
  FROM seen s FULL JOIN listed l USING (yyyymm, country, origin)
  LEFT JOIN appear a USING (yyyymm, origin) LEFT JOIN spread p USING (yyyymm, origin))
SELECT yyyymm, country, count(*) FILTER (is_listed), count(*) FILTER (is_seen),
  count(*) FILTER (is_listed AND NOT is_seen), count(*) FILTER (is_seen AND NOT is_listed),
  count(*) FILTER (is_seen AND countries = 1 AND appearances <> 1),
  count(*) FILTER (is_seen AND countries > 1 AND appearances = 1)
FROM facts GROUP BY yyyymm, country
