-- check_migration: reference result over the star tables (see star_tables.sql)
SELECT year, region_group, CAST(cc AS BIGINT) AS christian_count, CASE WHEN (tot) <> 0 THEN CAST(sign(CAST(cc AS HUGEINT) * 100) * ((2 * abs(CAST(CAST(cc AS HUGEINT) * 100 AS HUGEINT)) * 10 + (tot)) // (2 * (tot))) / 10 AS DECIMAL(38, 1)) END AS share_pct
FROM (SELECT *, sum(cc) OVER (PARTITION BY year) AS tot FROM (
  SELECT year, g AS region_group, sum(affiliated_count) AS cc
  FROM (SELECT *, CASE WHEN coalesce(region ILIKE '%africa%', false) THEN 'Sub-Saharan Africa' WHEN coalesce(region ILIKE '%europe%', false) THEN 'Europe' WHEN coalesce(region ILIKE '%latin%', false) OR coalesce(region ILIKE '%caribbean%', false) THEN 'Latin America & Caribbean' WHEN coalesce(region ILIKE '%north america%', false) THEN 'North America' WHEN coalesce(region ILIKE '%asia%', false) OR coalesce(region ILIKE '%pacific%', false) THEN 'Asia-Pacific' ELSE region END AS g FROM pop_full WHERE religion_name = 'Christianity' AND iso3 <> 'WLD') GROUP BY ALL))
