-- spot_top_seed_counts: reference result over the star tables (see star_tables.sql)
SELECT country_name, iso3, religion_name, affiliated_count, affiliated_pct_country FROM pop_full
WHERE source = 'pew_2015_seed' AND religion_name = 'Christianity' AND year = 2010 ORDER BY affiliated_count DESC NULLS LAST, iso3 LIMIT 10
