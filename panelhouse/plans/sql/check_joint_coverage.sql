-- check_joint_coverage: reference result over the star tables (see star_tables.sql)
SELECT m.country_name, m.media_years, coalesce(v.movement_years, 0) AS movement_years, m.first_media_year, m.last_media_year
FROM (SELECT c.country_name, count(DISTINCT f.year) AS media_years, min(f.year) AS first_media_year, max(f.year) AS last_media_year
      FROM fact_media_pen f JOIN dim_country c ON f.iso3 = c.iso3 WHERE coalesce(c.region ILIKE '%africa%', false) GROUP BY 1) m
LEFT JOIN (SELECT c.country_name, count(DISTINCT f.year) AS movement_years FROM fact_movement f JOIN dim_country c ON f.iso3 = c.iso3
           WHERE coalesce(c.region ILIKE '%africa%', false) GROUP BY 1) v ON m.country_name = v.country_name
WHERE m.media_years > 0
