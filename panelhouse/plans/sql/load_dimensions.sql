-- load_dimensions: reference result over the star tables (see star_tables.sql)
SELECT year, CAST(year - year % 10 AS INTEGER) AS decade, CAST(year - year % 100 AS INTEGER) AS century,
 year IN (2030, 2050) AS is_projection FROM seed_years
