-- load_movement_estimates: reference result over the star tables (see star_tables.sql)
SELECT iso3, year, movement, adherents, pct_of_country_pop, pct_of_christians, source, notes FROM fact_movement
