-- spot_entity_indicators: reference result over the star tables (see star_tables.sql)
SELECT year, radio_per_100, tv_per_100, mobile_per_100, internet_pct FROM fact_media_pen WHERE iso3 = 'NGA' ORDER BY year LIMIT 8
