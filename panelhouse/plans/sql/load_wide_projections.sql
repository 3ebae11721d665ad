-- load_wide_projections: reference result over the star tables (see star_tables.sql)
SELECT iso3, religion_name, year, affiliated_count, source, is_projection FROM fact_pop WHERE source = 'pew_2015'
