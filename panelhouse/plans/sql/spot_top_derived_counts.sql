-- spot_top_derived_counts: reference result over the star tables (see star_tables.sql)
SELECT country_name, iso3, affiliated_count, affiliated_pct_country, country_total_pop FROM pop_full
WHERE source = 'owid_pew' AND religion_name = 'Christianity' AND year = 2010 ORDER BY affiliated_count DESC NULLS LAST, iso3 LIMIT 10
