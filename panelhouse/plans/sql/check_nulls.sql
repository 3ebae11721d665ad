-- check_nulls: reference result over the star tables (see star_tables.sql)
SELECT 'fact_religious_population' AS table_name, count(*) FILTER (WHERE affiliated_count IS NULL) AS null_rows, count(*) AS total_rows FROM fact_pop
UNION ALL SELECT 'fact_media_penetration', count(*) FILTER (WHERE radio_per_100 IS NULL AND tv_per_100 IS NULL AND mobile_per_100 IS NULL AND internet_pct IS NULL), count(*) FROM fact_media_pen
