SELECT yyyymm, country, rank, count(DISTINCT origin) AS origins
FROM country_summary WHERE country IS NOT NULL GROUP BY yyyymm, country, rank
