-- load_indicators: reference result over the star tables (see star_tables.sql)
SELECT iso3, year, radio_per_100, tv_per_100, mobile_per_100, internet_pct, source FROM fact_media_pen
