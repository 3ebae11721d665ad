-- check_regional_shift: reference result over the star tables (see star_tables.sql)
SELECT * FROM (
SELECT year, is_projection, region, source, CAST(christian_count AS BIGINT) AS christian_count,
       CASE WHEN (year_total) <> 0 THEN CAST(sign(CAST(christian_count AS HUGEINT) * 100) * ((2 * abs(CAST(CAST(christian_count AS HUGEINT) * 100 AS HUGEINT)) * 100 + (year_total)) // (2 * (year_total))) / 100 AS DECIMAL(38, 2)) END AS pct_of_global_christians
FROM (SELECT *, sum(christian_count) OVER (PARTITION BY year) AS year_total FROM (
    SELECT year, year_flag AS is_projection, region, source, sum(affiliated_count) AS christian_count
    FROM pop_full WHERE religion_name = 'Christianity' GROUP BY ALL))) WHERE source = 'pew_key_figures'
