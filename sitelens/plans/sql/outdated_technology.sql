WITH newest AS (SELECT country, max(yyyymm) AS yyyymm FROM field_visits GROUP BY country),
appear AS (
  SELECT yyyymm, origin, count(country) AS appearances FROM country_summary GROUP BY yyyymm, origin),
local AS (
  SELECT DISTINCT f.country, f.origin
  FROM field_visits f JOIN newest n ON f.country = n.country AND f.yyyymm = n.yyyymm
  JOIN appear a ON a.yyyymm = f.yyyymm AND a.origin = f.origin AND a.appearances = 1),
-- Versions as twelve numbers, those that are missing being 0.
found AS (
  SELECT app, info, rtrim(url, '/') AS origin,
    list_resize(list_transform(string_split(info, '.'), lambda x: x::HUGEINT), 12, 0::HUGEINT) AS version
  FROM technologies
  WHERE crawl_date = (SELECT max(crawl_date) FROM technologies) AND regexp_full_match(info, '[0-9]+([.][0-9]+)*')),
greatest_seen AS (
  SELECT app, version AS top, min(info) AS newest FROM found f
  WHERE version = (SELECT max(version) FROM found g WHERE g.app = f.app) GROUP BY app, version),
sites AS (SELECT country, app, origin, max(version) AS version FROM found JOIN local USING (origin) GROUP BY ALL)
SELECT country, app, newest, count(*) AS origins, count(*) FILTER (version < top) AS outdated
FROM sites JOIN greatest_seen USING (app) GROUP BY country, app, newest
