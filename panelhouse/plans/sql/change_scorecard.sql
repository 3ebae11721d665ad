-- change_scorecard: reference result over the star tables (see star_tables.sql)
SELECT coalesce(region, 'Unknown') AS region, count(*) AS countries, CASE WHEN count(p10) > 0 THEN CAST(sign(CAST(sum(p10) * 1000 AS HUGEINT)) * ((2 * abs(CAST(CAST(sum(p10) * 1000 AS HUGEINT) AS HUGEINT)) * 100 + (count(p10) * 1000)) // (2 * (count(p10) * 1000))) / 100 AS DECIMAL(38, 2)) END AS mean_2010, CASE WHEN count(p20) > 0 THEN CAST(sign(CAST(sum(p20) * 1000 AS HUGEINT)) * ((2 * abs(CAST(CAST(sum(p20) * 1000 AS HUGEINT) AS HUGEINT)) * 100 + (count(p20) * 1000)) // (2 * (count(p20) * 1000))) / 100 AS DECIMAL(38, 2)) END AS mean_2020,
       CASE WHEN count(ch) > 0 THEN CAST(sign(CAST(sum(ch) * 1000 AS HUGEINT)) * ((2 * abs(CAST(CAST(sum(ch) * 1000 AS HUGEINT) AS HUGEINT)) * 100 + (count(ch) * 1000)) // (2 * (count(ch) * 1000))) / 100 AS DECIMAL(38, 2)) END AS mean_change, count(*) FILTER (WHERE direction = 'Growing') AS growing,
       count(*) FILTER (WHERE direction = 'Declining') AS declining, count(*) FILTER (WHERE direction = 'Stable') AS stable
FROM (SELECT *, p20 - p10 AS ch, CASE WHEN p20 - p10 > 1 THEN 'Growing' WHEN p20 - p10 < -1 THEN 'Declining' ELSE 'Stable' END AS direction
 FROM (SELECT iso3, any_value(country_name) AS country_name, any_value(region) AS region,
              max(affiliated_pct_country) FILTER (WHERE year = 2010) AS p10, max(affiliated_pct_country) FILTER (WHERE year = 2020) AS p20
       FROM pop_full WHERE source = 'owid_pew_aggregate' AND religion_name = 'Any Religion' GROUP BY iso3) WHERE p10 IS NOT NULL AND p20 IS NOT NULL) GROUP BY 1
