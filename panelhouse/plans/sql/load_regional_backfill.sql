-- load_regional_backfill: reference result over the star tables (see star_tables.sql)
SELECT iso3, religion_name, year, affiliated_count, affiliated_pct_country, 'pew_key_figures' AS source FROM bf_new
