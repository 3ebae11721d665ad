-- check_global_trend: reference result over the star tables (see star_tables.sql)
SELECT * FROM (
SELECT year, is_projection, religion_name, religion_family, propagation_model, source,
       CAST(global_count AS BIGINT) AS global_count, CASE WHEN (year_total) <> 0 THEN CAST(sign(CAST(global_count AS HUGEINT) * 100) * ((2 * abs(CAST(CAST(global_count AS HUGEINT) * 100 AS HUGEINT)) * 100 + (year_total)) // (2 * (year_total))) / 100 AS DECIMAL(38, 2)) END AS pct_of_world
FROM (SELECT *, sum(global_count) OVER (PARTITION BY year) AS year_total FROM (
    SELECT year, year_flag AS is_projection, religion_name, religion_family, propagation_model, source,
           sum(affiliated_count) AS global_count
    FROM pop_full GROUP BY ALL))) WHERE source = 'pew_key_figures'
