-- bloc_ratio_index: reference result over the star tables (see star_tables.sql)
SELECT year, CAST(sign(a) * ((2 * abs(CAST(a AS HUGEINT)) * 1 + (1000000)) // (2 * (1000000))) / 1 AS DECIMAL(38, 0)) AS africa_millions, CAST(sign(e) * ((2 * abs(CAST(e AS HUGEINT)) * 1 + (1000000)) // (2 * (1000000))) / 1 AS DECIMAL(38, 0)) AS europe_millions, r AS ratio,
       CASE WHEN r > 1 THEN 'Africa ahead' WHEN r < 1 THEN 'Europe ahead' WHEN r = 1 THEN 'Tied' END AS status
FROM (SELECT *, CASE WHEN e <> 0 THEN CAST(sign(a) * ((2 * abs(CAST(a AS HUGEINT)) * 100 + (e)) // (2 * (e))) / 100 AS DECIMAL(38, 2)) END AS r FROM (SELECT year, sum(affiliated_count) FILTER (WHERE coalesce(region ILIKE '%africa%', false) OR coalesce(country_name ILIKE '%africa%', false)) AS a,
        sum(affiliated_count) FILTER (WHERE coalesce(region ILIKE '%europe%', false) OR coalesce(country_name ILIKE '%europe%', false)) AS e
 FROM pop_full WHERE religion_name = 'Christianity' AND source IN ('pew_key_figures', 'pew_2015_seed') AND iso3 <> 'WLD' GROUP BY year))
