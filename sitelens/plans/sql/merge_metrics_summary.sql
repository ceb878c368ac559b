SELECT yyyymm, origin, sum(fast_fcp) AS fast_fcp, sum(avg_fcp) AS avg_fcp, sum(slow_fcp) AS slow_fcp,
       sum(fast_fid) AS fast_fid, sum(avg_fid) AS avg_fid, sum(slow_fid) AS slow_fid, max(p75_fcp) AS p75_fcp,
       count(*) AS source_rows
FROM metrics_summary GROUP BY yyyymm, origin
