-- check_survey_intensity: reference result over the star tables (see star_tables.sql)
SELECT region, year, wave, avg_pct_very_important AS very_important, avg_pct_weekly_attendance AS weekly,
 avg_pct_atheist AS atheist, country_count AS countries FROM (
SELECT region, year, wave, CASE WHEN count(pct_religion_very_important) > 0 THEN CAST(sign(CAST(sum(pct_religion_very_important) * 100 AS HUGEINT)) * ((2 * abs(CAST(CAST(sum(pct_religion_very_important) * 100 AS HUGEINT) AS HUGEINT)) * 100 + (count(pct_religion_very_important) * 100)) // (2 * (count(pct_religion_very_important) * 100))) / 100 AS DECIMAL(38, 2)) END AS avg_pct_very_important,
       CASE WHEN count(pct_attend_weekly) > 0 THEN CAST(sign(CAST(sum(pct_attend_weekly) * 100 AS HUGEINT)) * ((2 * abs(CAST(CAST(sum(pct_attend_weekly) * 100 AS HUGEINT) AS HUGEINT)) * 100 + (count(pct_attend_weekly) * 100)) // (2 * (count(pct_attend_weekly) * 100))) / 100 AS DECIMAL(38, 2)) END AS avg_pct_weekly_attendance,
       CASE WHEN count(pct_self_religious) > 0 THEN CAST(sign(CAST(sum(pct_self_religious) * 100 AS HUGEINT)) * ((2 * abs(CAST(CAST(sum(pct_self_religious) * 100 AS HUGEINT) AS HUGEINT)) * 100 + (count(pct_self_religious) * 100)) // (2 * (count(pct_self_religious) * 100))) / 100 AS DECIMAL(38, 2)) END AS avg_pct_self_religious,
       CASE WHEN count(pct_convinced_atheist) > 0 THEN CAST(sign(CAST(sum(pct_convinced_atheist) * 100 AS HUGEINT)) * ((2 * abs(CAST(CAST(sum(pct_convinced_atheist) * 100 AS HUGEINT) AS HUGEINT)) * 100 + (count(pct_convinced_atheist) * 100)) // (2 * (count(pct_convinced_atheist) * 100))) / 100 AS DECIMAL(38, 2)) END AS avg_pct_atheist, count(DISTINCT iso3) AS country_count
FROM survey_full GROUP BY region, year, wave)
