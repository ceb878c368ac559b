-- Shared prefix: the base cohort of country 'id' (local origins in its newest field month).
WITH newest AS (SELECT max(yyyymm) AS m FROM field_visits WHERE country = 'id'),
appear AS (
  SELECT origin, count(country) AS appearances FROM country_summary
  WHERE yyyymm = (SELECT m FROM newest) GROUP BY origin),
cohort AS (
  SELECT DISTINCT origin FROM field_visits
  WHERE country = 'id' AND yyyymm = (SELECT m FROM newest)
    AND origin IN (SELECT origin FROM appear WHERE appearances = 1))
