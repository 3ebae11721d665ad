-- spot_bloc_totals: reference result over the star tables (see star_tables.sql)
SELECT year, CASE WHEN coalesce(region ILIKE '%africa%', false) THEN 'Africa' WHEN coalesce(region ILIKE '%europe%', false) THEN 'Europe' ELSE 'Other' END AS bloc, CAST(sum(affiliated_count) AS BIGINT) AS total
FROM pop_full WHERE source = 'pew_2015_seed' AND religion_name = 'Christianity' AND year IN (2010, 2050) GROUP BY 1, 2
