-- check_key_figures: reference result over the star tables (see star_tables.sql)
SELECT year, iso3, country_name, religion_name, affiliated_count, affiliated_pct_country, source FROM pop_full
WHERE iso3 IN ('WLD', 'SSA', 'EUR', 'XNA', 'LAM') AND religion_name IN ('Christianity', 'Islam', 'Unaffiliated') AND year IN (1910, 2010, 2020, 2050)
