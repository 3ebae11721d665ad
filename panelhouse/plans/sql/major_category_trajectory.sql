-- major_category_trajectory: reference result over the star tables (see star_tables.sql)
SELECT year, religion_name, is_projection, CAST(sum(affiliated_count) AS BIGINT) AS total_count, CASE WHEN count(affiliated_pct_country) > 0 THEN CAST(sign(CAST(sum(affiliated_pct_country) * 1000 AS HUGEINT)) * ((2 * abs(CAST(CAST(sum(affiliated_pct_country) * 1000 AS HUGEINT) AS HUGEINT)) * 10 + (count(affiliated_pct_country) * 1000)) // (2 * (count(affiliated_pct_country) * 1000))) / 10 AS DECIMAL(38, 1)) END AS avg_pct
FROM pop_full WHERE source = 'pew_key_figures' AND iso3 = 'WLD' AND religion_name IN ('Christianity', 'Islam', 'Unaffiliated') AND year IN (1910, 1970, 2010, 2020, 2050)
GROUP BY year, religion_name, is_projection
