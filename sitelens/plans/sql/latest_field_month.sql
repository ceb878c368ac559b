SELECT 'id' AS country, max(yyyymm) AS yyyymm FROM field_visits WHERE country = 'id'
