-- survey_weighted_trend: reference result over the star tables (see star_tables.sql)
SELECT CASE WHEN coalesce(region ILIKE '%europe%', false) THEN 'Western Europe' WHEN coalesce(region ILIKE '%north america%', false) THEN 'North America' WHEN coalesce(region ILIKE '%africa%', false) THEN 'Sub-Saharan Africa' WHEN coalesce(region ILIKE '%latin%', false) OR coalesce(region ILIKE '%caribbean%', false) THEN 'Latin America' WHEN coalesce(region ILIKE '%middle east%', false) OR coalesce(region ILIKE '%north africa%', false) THEN 'Middle East & North Africa' WHEN coalesce(region ILIKE '%asia%', false) THEN 'Asia' ELSE 'Other' END AS region_group,
       year, wave, avg(important) AS very_important_pct, avg(weekly) AS weekly_pct, avg(atheist) AS atheist_pct,
       count(*) AS countries
FROM (SELECT m.iso3, m.region, s.year, s.wave,
             100 * coalesce(sum(w) FILTER (WHERE imp = 1), 0) / sum(w) FILTER (WHERE imp > 0) AS important,
             100 * coalesce(sum(w) FILTER (WHERE att = 1), 0) / sum(w) FILTER (WHERE att > 0) AS weekly,
             100 * coalesce(sum(w) FILTER (WHERE per = 3), 0) / sum(w) FILTER (WHERE per > 0) AS atheist
      FROM sv_ok s
      JOIN (SELECT source_file, row_in_file, any_value(coalesce(w_weight, s017, weight_w)) AS w
            FROM respondents GROUP BY ALL) r ON s.source_file = r.source_file AND s.row_in_file = r.row_in_file
      JOIN meta m ON s.iso3 = m.iso3
      WHERE isfinite(w) AND w > 0
      GROUP BY ALL)
GROUP BY ALL HAVING count(*) >= 3
