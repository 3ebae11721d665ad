-- two_category_race: reference result over the star tables (see star_tables.sql)
SELECT year, c AS christian_count, m AS muslim_count, CAST(sign(c) * ((2 * abs(CAST(c AS HUGEINT)) * 100 + (1000000000)) // (2 * (1000000000))) / 100 AS DECIMAL(38, 2)) AS christian_billions,
       CAST(sign(m) * ((2 * abs(CAST(m AS HUGEINT)) * 100 + (1000000000)) // (2 * (1000000000))) / 100 AS DECIMAL(38, 2)) AS muslim_billions, p AS is_projection
FROM (SELECT year, max(affiliated_count) FILTER (WHERE religion_name = 'Christianity') AS c,
             max(affiliated_count) FILTER (WHERE religion_name = 'Islam') AS m, bool_or(coalesce(is_projection, false)) AS p
      FROM pop_full WHERE source = 'pew_key_figures' AND iso3 = 'WLD' GROUP BY year)
