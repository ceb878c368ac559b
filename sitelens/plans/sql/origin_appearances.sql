{cohort}
SELECT origin, count(country) AS appearances FROM country_summary
WHERE yyyymm = (SELECT m FROM newest) GROUP BY origin
