{cohort},
c AS (
  SELECT yyyymm AS month, effective_connection_type.name AS name, count(*) AS counts
  FROM field_visits
  WHERE country = 'id' AND origin IN (SELECT origin FROM cohort) AND effective_connection_type.name IS NOT NULL
  GROUP BY ALL)
SELECT month, name, counts, counts / sum(counts) OVER (PARTITION BY month) AS share FROM c
