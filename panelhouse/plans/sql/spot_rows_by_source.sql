-- spot_rows_by_source: reference result over the star tables (see star_tables.sql)
SELECT source, count(DISTINCT iso3) AS countries, count(*) AS rows FROM fact_pop
WHERE source IN ('pew_2015_seed', 'owid_pew_aggregate') GROUP BY source
