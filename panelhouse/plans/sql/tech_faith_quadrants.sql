-- tech_faith_quadrants: reference result over the star tables (see star_tables.sql)
SELECT f.country_name, m.iso3, f.region, m.mi AS max_internet, m.mm AS max_mobile, f.affiliated_pct_country AS religious_pct,
       CASE WHEN m.mi > 75 AND f.affiliated_pct_country > 80 THEN 'High tech, high faith'
            WHEN m.mi > 75 AND f.affiliated_pct_country < 60 THEN 'High tech, low faith'
            WHEN m.mi < 30 AND f.affiliated_pct_country > 80 THEN 'Low tech, high faith' ELSE 'Mixed' END AS quadrant
FROM (SELECT iso3, max(internet_pct) AS mi, max(mobile_per_100) AS mm FROM fact_media_pen WHERE year BETWEEN 2018 AND 2023 GROUP BY iso3) m
JOIN pop_full f ON f.iso3 = m.iso3 AND f.source = 'owid_pew_aggregate' AND f.religion_name = 'Any Religion' AND f.year = 2020
WHERE m.mi IS NOT NULL AND f.affiliated_pct_country IS NOT NULL
