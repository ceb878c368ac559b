-- Shared prefix: local origins of every country and month.
WITH appear AS (
  SELECT yyyymm, origin, count(country) AS appearances FROM country_summary GROUP BY yyyymm, origin),
local AS (
  SELECT DISTINCT f.country, f.yyyymm, f.origin FROM field_visits f
  JOIN appear a ON a.yyyymm = f.yyyymm AND a.origin = f.origin AND a.appearances = 1),
months AS (
  SELECT country, yyyymm, row_number() OVER (PARTITION BY country ORDER BY yyyymm) - 1 AS idx
  FROM (SELECT DISTINCT country, yyyymm FROM field_visits))
