{cohort}
SELECT yyyymm AS month, effective_connection_type.name AS name,
       count(effective_connection_type.name) AS counts
FROM field_visits WHERE country = 'id' AND origin IN (SELECT origin FROM cohort)
GROUP BY yyyymm, effective_connection_type.name
