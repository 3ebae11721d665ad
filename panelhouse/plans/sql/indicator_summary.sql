-- indicator_summary: reference result over the star tables (see star_tables.sql)
SELECT country_name, iso3, year, CAST(round(mobile_per_100, 0) AS DECIMAL(38, 0)) AS mobile_per_100,
 CAST(round(tv_per_100, 0) AS DECIMAL(38, 0)) AS tv_per_100, CAST(round(internet_pct, 0) AS DECIMAL(38, 0)) AS internet_pct
FROM media_full WHERE iso3 IN ('NGA', 'COD', 'ETH', 'KEN', 'ZAF') AND year IN (1990, 1995, 2000, 2005, 2010, 2015, 2020)
 AND (mobile_per_100 IS NOT NULL OR tv_per_100 IS NOT NULL OR internet_pct IS NOT NULL)
