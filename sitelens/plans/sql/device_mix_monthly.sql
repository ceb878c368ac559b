SELECT yyyymm, country, count(DISTINCT origin) AS origins, avg(desktop_density) AS desktop,
       avg(phone_density) AS phone, avg(tablet_density) AS tablet
FROM country_summary WHERE country IS NOT NULL GROUP BY yyyymm, country
