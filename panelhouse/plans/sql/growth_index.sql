-- growth_index: reference result over the star tables (see star_tables.sql)
SELECT religion_name, CAST(sign(c1910) * ((2 * abs(CAST(c1910 AS HUGEINT)) * 1 + (1000000)) // (2 * (1000000))) / 1 AS DECIMAL(38, 0)) AS millions_1910, CAST(sign(c2010) * ((2 * abs(CAST(c2010 AS HUGEINT)) * 1 + (1000000)) // (2 * (1000000))) / 1 AS DECIMAL(38, 0)) AS millions_2010, CAST(sign(c2050) * ((2 * abs(CAST(c2050 AS HUGEINT)) * 1 + (1000000)) // (2 * (1000000))) / 1 AS DECIMAL(38, 0)) AS millions_2050,
       CASE WHEN c1910 <> 0 THEN CAST(sign(c2050) * ((2 * abs(CAST(c2050 AS HUGEINT)) * 10 + (c1910)) // (2 * (c1910))) / 10 AS DECIMAL(38, 1)) END AS growth_multiple,
       CAST(sign(c2050 - c1910) * ((2 * abs(CAST(c2050 - c1910 AS HUGEINT)) * 1 + (1000000)) // (2 * (1000000))) / 1 AS DECIMAL(38, 0)) AS net_new_millions
FROM (SELECT religion_name, max(affiliated_count) FILTER (WHERE year = 1910) AS c1910,
             max(affiliated_count) FILTER (WHERE year = 2010) AS c2010, max(affiliated_count) FILTER (WHERE year = 2050) AS c2050
      FROM pop_full WHERE source = 'pew_key_figures' AND iso3 = 'WLD' GROUP BY religion_name)
WHERE c1910 IS NOT NULL AND c2050 IS NOT NULL
