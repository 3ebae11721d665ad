-- country_map: reference result over the star tables (see star_tables.sql)
SELECT country_name, iso3, region, year, affiliated_count, affiliated_pct_country, is_projection FROM pop_full WHERE source = 'pew_2015_seed' AND religion_name = 'Christianity' AND year IN (2010, 2050) AND iso3 NOT IN ('WLD', 'SSA', 'EUR', 'XNA', 'LAM', 'MEA', 'ASP')
