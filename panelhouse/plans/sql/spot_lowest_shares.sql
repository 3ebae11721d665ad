-- spot_lowest_shares: reference result over the star tables (see star_tables.sql)
SELECT country_name, iso3, year, affiliated_pct_country FROM pop_full WHERE source = 'owid_pew_aggregate' AND religion_name = 'Any Religion' AND affiliated_pct_country IS NOT NULL
ORDER BY affiliated_pct_country, iso3, year LIMIT 10
