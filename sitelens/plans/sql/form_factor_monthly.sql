{cohort}
SELECT yyyymm AS month, form_factor.name AS name, count(form_factor.name) AS counts
FROM field_visits WHERE country = 'id' AND origin IN (SELECT origin FROM cohort)
GROUP BY yyyymm, form_factor.name
