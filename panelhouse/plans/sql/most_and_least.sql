-- most_and_least: reference result over the star tables (see star_tables.sql)
SELECT * FROM (SELECT 'Most religious' AS label, country_name, iso3, region, affiliated_pct_country FROM pop_full WHERE source = 'owid_pew_aggregate' AND religion_name = 'Any Religion' AND year = 2020
               AND affiliated_pct_country IS NOT NULL ORDER BY affiliated_pct_country DESC, iso3 LIMIT 10)
UNION ALL
SELECT * FROM (SELECT 'Least religious' AS label, country_name, iso3, region, affiliated_pct_country FROM pop_full WHERE source = 'owid_pew_aggregate' AND religion_name = 'Any Religion' AND year = 2020
               AND affiliated_pct_country IS NOT NULL ORDER BY affiliated_pct_country ASC, iso3 LIMIT 10)
