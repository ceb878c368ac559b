{cohort},
d AS (SELECT max(crawl_date) AS d FROM lighthouse)
SELECT (SELECT count(*) FROM cohort) AS cohort_origins,
  (SELECT count(DISTINCT rtrim(url, '/')) FROM lighthouse WHERE client = 'mobile' AND crawl_date = (SELECT d FROM d) AND rtrim(url, '/') IN (SELECT origin FROM cohort)) AS with_lighthouse,
  (SELECT count(DISTINCT rtrim(url, '/')) FROM summary_pages WHERE client = 'mobile' AND crawl_date = (SELECT d FROM d) AND rtrim(url, '/') IN (SELECT origin FROM cohort)) AS with_summary,
  (SELECT count(DISTINCT rtrim(url, '/')) FROM technologies WHERE client = 'mobile' AND crawl_date = (SELECT d FROM d) AND rtrim(url, '/') IN (SELECT origin FROM cohort)) AS with_technologies,
  (SELECT count(DISTINCT rtrim(page, '/')) FROM response_bodies WHERE client = 'mobile' AND crawl_date = (SELECT d FROM d) AND rtrim(page, '/') IN (SELECT origin FROM cohort)) AS with_bodies
