-- survey_divergence: reference result over the star tables (see star_tables.sql)
SELECT * FROM (SELECT CASE WHEN coalesce(region ILIKE '%europe%', false) THEN 'Western Europe' WHEN coalesce(region ILIKE '%north america%', false) THEN 'North America' WHEN coalesce(region ILIKE '%africa%', false) THEN 'Sub-Saharan Africa' WHEN coalesce(region ILIKE '%latin%', false) OR coalesce(region ILIKE '%caribbean%', false) THEN 'Latin America' WHEN coalesce(region ILIKE '%middle east%', false) OR coalesce(region ILIKE '%north africa%', false) THEN 'Middle East & North Africa' WHEN coalesce(region ILIKE '%asia%', false) THEN 'Asia' ELSE 'Other' END AS region_group, year, wave,
       CASE WHEN count(pct_religion_very_important) > 0 THEN CAST(sign(CAST(sum(pct_religion_very_important) * 100 AS HUGEINT)) * ((2 * abs(CAST(CAST(sum(pct_religion_very_important) * 100 AS HUGEINT) AS HUGEINT)) * 10 + (count(pct_religion_very_important) * 100)) // (2 * (count(pct_religion_very_important) * 100))) / 10 AS DECIMAL(38, 1)) END AS avg_very_important, CASE WHEN count(pct_attend_weekly) > 0 THEN CAST(sign(CAST(sum(pct_attend_weekly) * 100 AS HUGEINT)) * ((2 * abs(CAST(CAST(sum(pct_attend_weekly) * 100 AS HUGEINT) AS HUGEINT)) * 10 + (count(pct_attend_weekly) * 100)) // (2 * (count(pct_attend_weekly) * 100))) / 10 AS DECIMAL(38, 1)) END AS avg_weekly,
       CASE WHEN count(pct_convinced_atheist) > 0 THEN CAST(sign(CAST(sum(pct_convinced_atheist) * 100 AS HUGEINT)) * ((2 * abs(CAST(CAST(sum(pct_convinced_atheist) * 100 AS HUGEINT) AS HUGEINT)) * 10 + (count(pct_convinced_atheist) * 100)) // (2 * (count(pct_convinced_atheist) * 100))) / 10 AS DECIMAL(38, 1)) END AS avg_atheist, count(DISTINCT iso3) AS countries
FROM survey_full GROUP BY ALL) WHERE countries >= 3
