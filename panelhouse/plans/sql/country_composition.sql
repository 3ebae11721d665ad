-- country_composition: reference result over the star tables (see star_tables.sql)
SELECT country_name, iso3, religion_name, affiliated_count, affiliated_pct_country FROM pop_full
WHERE source = 'pew_2015_seed' AND year = 2010 AND iso3 IN ('USA', 'BRA', 'MEX', 'COD', 'RUS', 'PHL', 'NGA', 'ETH', 'DEU', 'GBR',
 'IDN', 'PAK', 'BGD', 'EGY', 'IRN', 'TUR', 'IND', 'DZA', 'MAR', 'CHN', 'THA', 'JPN')
