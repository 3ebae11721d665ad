-- all_categories_timeline: reference result over the star tables (see star_tables.sql)
SELECT year, religion_name, propagation_model, CAST(sign(affiliated_count) * ((2 * abs(CAST(affiliated_count AS HUGEINT)) * 1 + (1000000)) // (2 * (1000000))) / 1 AS DECIMAL(38, 0)) AS millions, affiliated_pct_country, is_projection
FROM pop_full WHERE source = 'pew_key_figures' AND iso3 = 'WLD' AND religion_name NOT IN ('Any Religion', 'Other Religion')
