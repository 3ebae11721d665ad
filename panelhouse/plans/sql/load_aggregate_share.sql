-- load_aggregate_share: reference result over the star tables (see star_tables.sql)
SELECT iso3, religion_name, year, affiliated_pct_country, source FROM fact_pop WHERE source = 'owid_pew_aggregate'
