{local_months},
recent AS (SELECT yyyymm FROM months WHERE country = 'id' ORDER BY yyyymm DESC LIMIT 3),
n AS (SELECT count(*) AS months FROM recent)
SELECT origin, (SELECT months FROM n) AS months FROM local
WHERE country = 'id' AND yyyymm IN (SELECT yyyymm FROM recent)
GROUP BY origin HAVING count(*) = (SELECT months FROM n)
