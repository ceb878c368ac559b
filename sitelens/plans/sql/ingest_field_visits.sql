SELECT country, yyyymm, origin, effective_connection_type.name AS connection, form_factor.name AS form_factor,
       first_contentful_paint
FROM field_visits
WHERE country IS NOT NULL AND yyyymm IS NOT NULL AND regexp_full_match(yyyymm, '[0-9]{6}') AND origin IS NOT NULL
