-- mobile_milestones: reference result over the star tables (see star_tables.sql)
SELECT * FROM (SELECT any_value(country_name) AS country_name, iso3,
   min(year) FILTER (WHERE mobile_per_100 >= 10) AS year_10, min(year) FILTER (WHERE mobile_per_100 >= 50) AS year_50,
   min(year) FILTER (WHERE mobile_per_100 >= 100) AS year_100, max(mobile_per_100) AS peak_mobile
 FROM media_full WHERE coalesce(region ILIKE '%africa%', false) OR iso3 IN ('BRA', 'COL', 'MEX', 'PER', 'PHL', 'IND', 'IDN')
 GROUP BY iso3) WHERE year_10 IS NOT NULL
