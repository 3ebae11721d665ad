-- check_indicator_coverage: reference result over the star tables (see star_tables.sql)
SELECT country_name, iso3, year, radio_per_100, tv_per_100, mobile_per_100, internet_pct FROM media_full
WHERE iso3 IN ('NGA', 'GHA', 'KEN', 'ZAF', 'ETH') AND year IN (1980, 1990, 2000, 2010, 2020)
