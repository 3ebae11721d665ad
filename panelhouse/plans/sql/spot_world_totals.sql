-- spot_world_totals: reference result over the star tables (see star_tables.sql)
SELECT year, religion_name, affiliated_count, affiliated_pct_country, source FROM fact_pop WHERE iso3 = 'WLD'
ORDER BY year, affiliated_count DESC NULLS LAST, religion_name, source LIMIT 10
