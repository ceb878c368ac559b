{local_months},
l AS (SELECT l.country, l.origin, m.idx, l.yyyymm FROM local l JOIN months m USING (country, yyyymm)),
islands AS (
  SELECT *, idx - row_number() OVER (PARTITION BY country, origin ORDER BY idx) AS grp FROM l),
ranges AS (
  SELECT country, origin, min(yyyymm) AS valid_from, max(idx) AS last_idx FROM islands
  GROUP BY country, origin, grp)
SELECT r.country, r.origin, r.valid_from, m.yyyymm AS valid_to
FROM ranges r LEFT JOIN months m ON m.country = r.country AND m.idx = r.last_idx + 1
