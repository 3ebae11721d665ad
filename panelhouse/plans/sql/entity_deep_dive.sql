-- entity_deep_dive: reference result over the star tables (see star_tables.sql)
SELECT year, CAST(round(radio_per_100, 1) AS DECIMAL(38, 1)) AS radio_per_100, CAST(round(tv_per_100, 1) AS DECIMAL(38, 1)) AS tv_per_100, CAST(round(mobile_per_100, 1) AS DECIMAL(38, 1)) AS mobile_per_100, CAST(round(internet_pct, 1) AS DECIMAL(38, 1)) AS internet_pct FROM fact_media_pen WHERE iso3 = 'NGA'
