-- world_share_race: reference result over the star tables (see star_tables.sql)
SELECT year, religion_name, affiliated_count, CASE WHEN (tot) <> 0 THEN CAST(sign(CAST(affiliated_count AS HUGEINT) * 100) * ((2 * abs(CAST(CAST(affiliated_count AS HUGEINT) * 100 AS HUGEINT)) * 10 + (tot)) // (2 * (tot))) / 10 AS DECIMAL(38, 1)) END AS share_pct, is_projection
FROM (SELECT *, sum(affiliated_count) OVER (PARTITION BY year) AS tot FROM pop_full WHERE source = 'pew_key_figures' AND iso3 = 'WLD')
WHERE religion_name NOT IN ('Any Religion', 'Other Religion')
