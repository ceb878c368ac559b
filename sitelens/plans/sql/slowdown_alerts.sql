WITH series AS (
  SELECT yyyymm, origin, sum(fast_fcp) AS fast_fcp FROM metrics_summary GROUP BY yyyymm, origin HAVING sum(fast_fcp) IS NOT NULL)
SELECT s.yyyymm, s.origin, s.fast_fcp, avg(h.fast_fcp) AS usual, stddev_samp(h.fast_fcp) AS spread, count(*) AS months
FROM series s JOIN series h ON h.origin = s.origin AND h.yyyymm < s.yyyymm
GROUP BY s.yyyymm, s.origin, s.fast_fcp
HAVING count(*) >= 6 AND min(h.fast_fcp) < max(h.fast_fcp)
  AND s.fast_fcp < avg(h.fast_fcp) - 2 * stddev_samp(h.fast_fcp)
