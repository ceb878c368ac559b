SELECT * FROM country_summary
WHERE yyyymm IS NOT NULL AND regexp_full_match(yyyymm, '[0-9]{6}') AND origin IS NOT NULL
