{local_months},
l AS (SELECT l.origin, m.idx, m.yyyymm FROM local l JOIN months m USING (country, yyyymm) WHERE l.country = 'id'),
pm AS (SELECT * FROM months WHERE country = 'id')
SELECT cur.yyyymm AS month,
  (SELECT count(*) FROM l a WHERE a.idx = cur.idx AND NOT EXISTS (SELECT 1 FROM l b WHERE b.idx = cur.idx - 1 AND b.origin = a.origin)) AS entered,
  (SELECT count(*) FROM l b WHERE b.idx = cur.idx - 1 AND NOT EXISTS (SELECT 1 FROM l a WHERE a.idx = cur.idx AND a.origin = b.origin)) AS exited,
  (SELECT count(*) FROM l a JOIN l b ON a.origin = b.origin AND a.idx = cur.idx AND b.idx = cur.idx - 1) AS stayed
FROM pm cur WHERE cur.idx > 0
