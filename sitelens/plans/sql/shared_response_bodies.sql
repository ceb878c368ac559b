SELECT body, length(body) AS length, count(DISTINCT page) AS pages, count(*) AS responses
FROM response_bodies WHERE body IS NOT NULL AND length(body) > 0
GROUP BY body HAVING count(DISTINCT page) >= 2
