-- load_country_seed: reference result over the star tables (see star_tables.sql)
SELECT iso3, religion_name, year, affiliated_count, affiliated_pct_country, source, is_projection FROM fact_pop
WHERE source = 'pew_2015_seed'
