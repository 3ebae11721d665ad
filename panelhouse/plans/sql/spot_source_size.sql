-- spot_source_size: reference result over the star tables (see star_tables.sql)
SELECT count(DISTINCT iso3) AS countries, count(*) AS rows FROM fact_pop WHERE source = 'owid_pew'
