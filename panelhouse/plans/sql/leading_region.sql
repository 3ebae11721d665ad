-- leading_region: reference result over the star tables (see star_tables.sql)
SELECT year, region_group, CAST(sign(cc) * ((2 * abs(CAST(cc AS HUGEINT)) * 1 + (1000000)) // (2 * (1000000))) / 1 AS DECIMAL(38, 0)) AS millions FROM (
  SELECT year, g AS region_group, sum(affiliated_count) AS cc FROM (SELECT *, CASE WHEN coalesce(country_name ILIKE '%sub-saharan%', false) OR coalesce(region ILIKE '%africa%', false) THEN 'Sub-Saharan Africa' WHEN coalesce(country_name ILIKE '%europe%', false) OR coalesce(region ILIKE '%europe%', false) THEN 'Europe' WHEN coalesce(country_name ILIKE '%latin%', false) OR coalesce(region ILIKE '%latin%', false) THEN 'Latin America & Caribbean' WHEN coalesce(country_name ILIKE '%north america%', false) OR coalesce(region ILIKE '%north america%', false) THEN 'North America' WHEN coalesce(country_name ILIKE '%asia%', false) OR coalesce(region ILIKE '%asia%', false) OR coalesce(region ILIKE '%pacific%', false) THEN 'Asia-Pacific' ELSE NULL END AS g FROM pop_full WHERE religion_name = 'Christianity' AND source IN ('pew_key_figures', 'pew_2015_seed') AND iso3 <> 'WLD')
  WHERE g IS NOT NULL GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY year ORDER BY cc DESC NULLS LAST, region_group) = 1
