-- load_shares_from_aggregate: reference result over the star tables (see star_tables.sql)
SELECT w.iso3, 'Any Religion' AS religion_name, w.year_int AS year,
       CASE WHEN p.pop <> 0 AND w.any_religion <> 0 THEN
           CAST((CAST(p.pop AS HUGEINT) * CAST(CAST(CAST(w.any_religion AS VARCHAR) AS DECIMAL(18, 6)) * 1000000 AS HUGEINT)) // 100000000 AS BIGINT)
       END AS affiliated_count,
       CAST(round(CAST(CAST(w.any_religion AS VARCHAR) AS DECIMAL(18, 6)), 3) AS DECIMAL(6, 3)) AS affiliated_pct_country,
       p.pop AS country_total_pop, 'owid_pew' AS source
FROM (SELECT * FROM (
          SELECT s.*, coalesce(d.iso3, i2.iso3, CASE WHEN regexp_matches(s.code_norm, '^[A-Z]{3}$') THEN s.code_norm END) AS iso3
          FROM ss s LEFT JOIN (SELECT DISTINCT iso3 FROM dim_after_meta) d ON s.code_norm = d.iso3
          LEFT JOIN iso2_lookup i2 ON s.code_norm = i2.iso2
          WHERE s.kind = 'aggregate' AND length(s.code_norm) <= 3 AND s.year_int IS NOT NULL
            AND s.any_religion IS NOT NULL AND NOT isnan(s.any_religion))
      WHERE iso3 IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY iso3, year_int ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1) w
LEFT JOIN pop p ON w.ent = p.ent AND w.year_int = p.yr
