-- check_row_counts: reference result over the star tables (see star_tables.sql)
SELECT 'dim_country' AS table_name, count(*) AS rows FROM dim_country UNION ALL SELECT 'dim_religion', count(*) FROM dim_religion
UNION ALL SELECT 'dim_year', count(*) FROM dim_year UNION ALL SELECT 'fact_religious_population', count(*) FROM fact_pop
UNION ALL SELECT 'fact_wvs_religiosity', count(*) FROM fact_survey UNION ALL SELECT 'fact_media_penetration', count(*) FROM fact_media_pen
UNION ALL SELECT 'fact_pentecostal_growth', count(*) FROM fact_movement
