-- indicator_trajectory: reference result over the star tables (see star_tables.sql)
SELECT country_name, iso3, year, CAST(round(radio_per_100, 1) AS DECIMAL(38, 1)) AS radio_per_100, CAST(round(tv_per_100, 1) AS DECIMAL(38, 1)) AS tv_per_100, CAST(round(mobile_per_100, 1) AS DECIMAL(38, 1)) AS mobile_per_100, CAST(round(internet_pct, 1) AS DECIMAL(38, 1)) AS internet_pct FROM media_full
WHERE iso3 IN ('NGA', 'GHA', 'KEN', 'ZAF', 'ETH', 'TZA', 'UGA', 'CMR', 'SEN') AND year IN (1960, 1970, 1980, 1990, 2000, 2005, 2010, 2015, 2020)
