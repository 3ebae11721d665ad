-- load_shares_with_population: reference result over the star tables (see star_tables.sql)
SELECT iso3, religion_name, year, affiliated_count, affiliated_pct_country, country_total_pop, source
FROM fact_pop WHERE source = 'owid_pew'
