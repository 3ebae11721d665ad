-- spot_dominant_category: reference result over the star tables (see star_tables.sql)
SELECT country_name, iso3, religion_name, affiliated_pct_country FROM (
  SELECT *, max(affiliated_pct_country) OVER (PARTITION BY iso3) AS mx FROM pop_full WHERE source = 'owid_multi_religion' AND year = 2010)
WHERE affiliated_pct_country = mx ORDER BY country_name, religion_name, iso3 LIMIT 20
