-- crossover: reference result over the star tables (see star_tables.sql)
SELECT year, CAST(a AS BIGINT) AS africa_count, CAST(e AS BIGINT) AS europe_count,
       CASE WHEN a > e THEN 'Africa leads' ELSE 'Europe leads' END AS leader FROM (SELECT year, sum(affiliated_count) FILTER (WHERE coalesce(region ILIKE '%africa%', false) OR coalesce(country_name ILIKE '%africa%', false)) AS a,
        sum(affiliated_count) FILTER (WHERE coalesce(region ILIKE '%europe%', false) OR coalesce(country_name ILIKE '%europe%', false)) AS e
 FROM pop_full WHERE religion_name = 'Christianity' AND source IN ('pew_key_figures', 'pew_2015_seed') AND iso3 <> 'WLD' GROUP BY year)
