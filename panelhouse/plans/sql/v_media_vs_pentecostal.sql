-- v_media_vs_pentecostal: reference result over the star tables (see star_tables.sql)
SELECT m.country_name, m.sub_region, m.year, m.radio_per_100, m.tv_per_100, m.mobile_per_100, m.internet_pct,
       v.movement, v.adherents AS pentecostal_adherents, v.pct_of_country_pop AS pentecostal_pct
FROM media_full m LEFT JOIN fact_movement v ON m.iso3 = v.iso3 AND m.year = v.year
WHERE m.region = 'Sub-Saharan Africa'
