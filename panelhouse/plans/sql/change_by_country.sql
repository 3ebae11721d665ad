-- change_by_country: reference result over the star tables (see star_tables.sql)
SELECT country_name, iso3, region, p10 AS pct_2010, p20 AS pct_2020, CAST(round(ch, 2) AS DECIMAL(38, 2)) AS change_pct, direction FROM (SELECT *, p20 - p10 AS ch, CASE WHEN p20 - p10 > 1 THEN 'Growing' WHEN p20 - p10 < -1 THEN 'Declining' ELSE 'Stable' END AS direction
 FROM (SELECT iso3, any_value(country_name) AS country_name, any_value(region) AS region,
              max(affiliated_pct_country) FILTER (WHERE year = 2010) AS p10, max(affiliated_pct_country) FILTER (WHERE year = 2020) AS p20
       FROM pop_full WHERE source = 'owid_pew_aggregate' AND religion_name = 'Any Religion' GROUP BY iso3) WHERE p10 IS NOT NULL AND p20 IS NOT NULL)
