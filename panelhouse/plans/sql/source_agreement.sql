-- source_agreement: reference result over the star tables (see star_tables.sql)
SELECT iso3, religion_name, year, count(DISTINCT source) AS sources,
       min(affiliated_pct_country) AS min_pct, max(affiliated_pct_country) AS max_pct,
       CASE WHEN count(affiliated_pct_country) > 1 THEN max(affiliated_pct_country) - min(affiliated_pct_country) END AS pct_gap,
       min(affiliated_count) AS min_count, max(affiliated_count) AS max_count,
       CASE WHEN count(affiliated_count) > 1 THEN max(affiliated_count) - min(affiliated_count) END AS count_gap
FROM fact_pop GROUP BY iso3, religion_name, year HAVING count(DISTINCT source) > 1
