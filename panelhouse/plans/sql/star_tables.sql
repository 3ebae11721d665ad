-- The warehouse star computed directly from the landed tables, as common table
-- expressions: dim_country, dim_religion, dim_year, fact_pop, fact_media,
-- fact_movement and fact_survey.  It restates the load rules in plain SQL,
-- independently of the Spark jobs, so each analysis can be checked against it.
cat_map(category, religion_name) AS (
    VALUES ('Christians', 'Christianity'), ('Muslims', 'Islam'), ('Hindus', 'Hinduism'),
           ('Buddhists', 'Buddhism'), ('Jews', 'Judaism'), ('Folk Religions', 'Folk/Indigenous'),
           ('Other Religions', 'Other Religion'), ('Unaffiliated', 'Unaffiliated')
),
dim_religion(religion_name, religion_family, propagation_model) AS (
    VALUES ('Christianity', 'Abrahamic', 'Universalising'), ('Islam', 'Abrahamic', 'Universalising'),
           ('Hinduism', 'Dharmic', 'Ethnic'), ('Buddhism', 'Dharmic', 'Syncretic'),
           ('Folk/Indigenous', 'Indigenous', 'Ethnic'), ('Judaism', 'Abrahamic', 'Ethnic'),
           ('Other Religion', 'Other', NULL), ('Unaffiliated', 'None', NULL),
           ('Any Religion', NULL, 'Aggregate')
),
seed_years AS (
    SELECT DISTINCT CAST(y AS INTEGER) AS year FROM (
        SELECT unnest(range(1900, 2001, 10)) AS y
        UNION ALL SELECT unnest([2010, 2015, 2020, 2030, 2050])
        UNION ALL SELECT unnest([1981, 1982, 1984, 1990, 1991, 2017, 2018, 2019, 2021, 2022])
        UNION ALL SELECT unnest(range(1993, 2015)))
),
pf AS (SELECT *, row_number() OVER () AS rn FROM published_figures),
-- key figures
kf AS (
    SELECT pf.*, m.religion_name, CASE WHEN code = 'NAM' THEN 'XNA' ELSE code END AS iso3
    FROM pf LEFT JOIN cat_map m ON pf.category = m.category
    WHERE figure_set = 'key_figures'
),
kf_ok AS (SELECT * FROM kf WHERE religion_name IS NOT NULL AND year IN (SELECT year FROM seed_years)),
kf_rows AS (
    SELECT iso3, religion_name, year, count AS affiliated_count,
           CAST(round(CAST(CAST(pct AS VARCHAR) AS DECIMAL(18, 6)), 3) AS DECIMAL(6, 3)) AS affiliated_pct_country
    FROM (SELECT *, row_number() OVER (PARTITION BY iso3, religion_name, year ORDER BY rn DESC) AS k FROM kf_ok)
    WHERE k = 1
),
kf_countries AS (
    SELECT iso3, entity_name AS country_name, region, 1 AS job
    FROM (SELECT *, row_number() OVER (PARTITION BY iso3 ORDER BY rn) AS k FROM kf_ok) WHERE k = 1
),
-- country metadata
cp_list AS (
    SELECT page_id, fetched_at,
           json_transform(json_extract(body, '$[1]'),
               '[{"id":"VARCHAR","iso2Code":"VARCHAR","name":"VARCHAR","region":{"id":"VARCHAR","value":"VARCHAR"},"incomeLevel":{"value":"VARCHAR"}}]') AS recs
    FROM country_pages WHERE json_type(json_extract(body, '$[1]')) = 'ARRAY'
),
cp_rec AS (SELECT page_id, fetched_at, unnest(recs) AS r, generate_subscripts(recs, 1) AS pos FROM cp_list),
cp AS (
    SELECT page_id, fetched_at, pos,
           nullif(regexp_replace(r.id, '^\s+|\s+$', '', 'g'), '') AS iso3,
           nullif(regexp_replace(r.iso2Code, '^\s+|\s+$', '', 'g'), '') AS iso2,
           nullif(regexp_replace(r.name, '^\s+|\s+$', '', 'g'), '') AS country_name,
           nullif(regexp_replace(r.region.value, '^\s+|\s+$', '', 'g'), '') AS region,
           r.region.id AS region_id,
           nullif(regexp_replace(r.incomeLevel.value, '^\s+|\s+$', '', 'g'), '') AS wb_income_group
    FROM cp_rec
),
meta AS (
    SELECT iso3,
           (array_agg(iso2 ORDER BY fetched_at DESC, page_id DESC, pos DESC))[1] AS iso2,
           (array_agg(wb_income_group ORDER BY fetched_at DESC, page_id DESC, pos DESC))[1] AS wb_income_group,
           (array_agg(region ORDER BY fetched_at DESC, page_id DESC, pos DESC) FILTER (WHERE region IS NOT NULL))[1] AS region,
           (array_agg(country_name ORDER BY fetched_at, page_id, pos) FILTER (WHERE country_name IS NOT NULL))[1] AS country_name
    FROM cp WHERE region_id IS DISTINCT FROM 'NA' AND iso3 IS NOT NULL GROUP BY iso3
),
-- wide projection sheet
pc AS (
    SELECT *, regexp_replace(country, '^\s+|\s+$', '', 'g') AS cname,
           CASE WHEN regexp_matches(header, '^\s*(\d{4})\s+(.+?)\s*$') THEN 1
                WHEN regexp_matches(header, '^\s*(.+?)\s+(\d{4})\s*$') THEN 2
                WHEN regexp_matches(header, '^\s*(\d{4})_(.+?)\s*$') THEN 3 ELSE 4 END AS form,
           CASE WHEN regexp_matches(header, '^\s*(\d{4})\s+(.+?)\s*$') THEN CAST(regexp_extract(header, '^\s*(\d{4})\s+(.+?)\s*$', 1) AS INTEGER)
                WHEN regexp_matches(header, '^\s*(.+?)\s+(\d{4})\s*$') THEN CAST(regexp_extract(header, '^\s*(.+?)\s+(\d{4})\s*$', 2) AS INTEGER)
                WHEN regexp_matches(header, '^\s*(\d{4})_(.+?)\s*$') THEN CAST(regexp_extract(header, '^\s*(\d{4})_(.+?)\s*$', 1) AS INTEGER)
           END AS hyear,
           CASE WHEN regexp_matches(header, '^\s*(\d{4})\s+(.+?)\s*$') THEN regexp_extract(header, '^\s*(\d{4})\s+(.+?)\s*$', 2)
                WHEN regexp_matches(header, '^\s*(.+?)\s+(\d{4})\s*$') THEN regexp_extract(header, '^\s*(.+?)\s+(\d{4})\s*$', 1)
                WHEN regexp_matches(header, '^\s*(\d{4})_(.+?)\s*$') THEN regexp_extract(header, '^\s*(\d{4})_(.+?)\s*$', 2)
                ELSE regexp_replace(header, '^\s+|\s+$', '', 'g') END AS hcat,
           regexp_replace(regexp_replace(cell, ',', '', 'g'), '^\s+|\s+$', '', 'g') AS cell_clean
    FROM projection_cells
),
pc2 AS (
    SELECT pc.*, m.religion_name,
           CASE WHEN regexp_matches(cell_clean, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
                THEN CAST(trunc(CAST(cell_clean AS DECIMAL(38, 6))) AS BIGINT) END AS cnt
    FROM pc LEFT JOIN cat_map m ON pc.hcat = m.category
),
pc_headers AS (SELECT DISTINCT sheet, header, form, hyear, religion_name FROM pc2 WHERE religion_name IS NOT NULL),
pc_header_years AS (
    SELECT sheet, header, form, religion_name, CAST(y AS INTEGER) AS year
    FROM (SELECT *, unnest(CASE WHEN hyear IS NULL THEN [2010, 2020, 2030, 2050] ELSE [hyear] END) AS y FROM pc_headers)
    WHERE y IN (2010, 2020, 2030, 2050)
),
pc_chosen AS (
    SELECT sheet, header, religion_name, year FROM (
        SELECT *, row_number() OVER (PARTITION BY sheet, year, religion_name ORDER BY form, header) AS k
        FROM pc_header_years) WHERE k = 1
),
known_names AS (
    SELECT lower(country_name) AS lname, min(iso3) AS iso3 FROM (
        SELECT iso3, country_name FROM kf_countries UNION ALL SELECT iso3, country_name FROM meta)
    WHERE country_name IS NOT NULL GROUP BY 1
),
pc_cand AS (
    SELECT n.iso3, c.religion_name, c.year, p.sheet, p.row_no, p.cnt
    FROM pc2 p JOIN pc_chosen c ON p.sheet = c.sheet AND p.header = c.header AND p.religion_name = c.religion_name
    JOIN known_names n ON lower(p.cname) = n.lname
    WHERE p.cname IS NOT NULL AND lower(p.cname) NOT IN ('', 'nan', 'total', 'world') AND p.cnt IS NOT NULL
),
proj_rows AS (
    SELECT iso3, religion_name, year, cnt AS affiliated_count FROM (
        SELECT *, row_number() OVER (PARTITION BY iso3, religion_name, year ORDER BY sheet DESC, row_no DESC) AS k
        FROM pc_cand) WHERE k = 1
),
proj_countries AS (
    SELECT m.iso3, m.country_name, m.region, 2 AS job FROM meta m
    WHERE m.iso3 IN (SELECT iso3 FROM proj_rows) AND m.iso3 NOT IN (SELECT iso3 FROM kf_countries)
),
dim_after_meta AS (
    SELECT iso3, country_name FROM kf_countries UNION SELECT iso3, country_name FROM proj_countries
    UNION SELECT iso3, country_name FROM meta
),
iso2_lookup AS (SELECT iso2, min(iso3) AS iso3 FROM meta WHERE iso2 IS NOT NULL GROUP BY iso2),
-- indicator pages
ip_list AS (
    SELECT page_id, indicator, fetched_at,
           json_transform(json_extract(body, '$[1]'), '[{"country":{"id":"VARCHAR"},"date":"VARCHAR","value":"DOUBLE"}]') AS recs
    FROM indicator_pages WHERE json_type(json_extract(body, '$[1]')) = 'ARRAY'
),
ip AS (
    SELECT page_id, indicator, fetched_at, r.country.id AS code,
           CAST(trunc(TRY_CAST(regexp_replace(r.date, '^\s+|\s+$', '', 'g') AS DECIMAL(38, 6))) AS INTEGER) AS year,
           CASE WHEN NOT isnan(r.value) THEN r.value END AS value
    FROM (SELECT page_id, indicator, fetched_at, unnest(recs) AS r FROM ip_list)
),
ip_res AS (
    SELECT coalesce(d.iso3, i2.iso3) AS iso3, ip.*
    FROM ip LEFT JOIN (SELECT DISTINCT iso3 FROM dim_after_meta) d ON ip.code = d.iso3
    LEFT JOIN iso2_lookup i2 ON ip.code = i2.iso2
    WHERE ip.value IS NOT NULL AND ip.year IS NOT NULL
),
ip_latest AS (
    SELECT iso3, year, indicator, value FROM (
        SELECT *, row_number() OVER (PARTITION BY iso3, year, indicator ORDER BY fetched_at DESC, page_id DESC, value DESC) AS k
        FROM ip_res WHERE iso3 IS NOT NULL) WHERE k = 1
),
fact_media AS (
    SELECT iso3, year,
           CAST(max(CASE WHEN indicator = 'MD.RAD.P100' THEN CAST(CAST(value AS VARCHAR) AS DECIMAL(18, 6)) END) AS DECIMAL(18, 6)) AS radio_raw,
           CAST(max(CASE WHEN indicator = 'MD.TVS.P100' THEN CAST(CAST(value AS VARCHAR) AS DECIMAL(18, 6)) END) AS DECIMAL(18, 6)) AS tv_raw,
           CAST(max(CASE WHEN indicator = 'MD.MOB.P100' THEN CAST(CAST(value AS VARCHAR) AS DECIMAL(18, 6)) END) AS DECIMAL(18, 6)) AS mobile_raw,
           CAST(max(CASE WHEN indicator = 'MD.NET.PCT' THEN CAST(CAST(value AS VARCHAR) AS DECIMAL(18, 6)) END) AS DECIMAL(18, 6)) AS internet_raw
    FROM ip_latest GROUP BY iso3, year
),
fact_media_pen AS (
    SELECT iso3, year,
           CAST(round(radio_raw, 2) AS DECIMAL(7, 2)) AS radio_per_100,
           CAST(round(tv_raw, 2) AS DECIMAL(7, 2)) AS tv_per_100,
           CAST(round(mobile_raw, 2) AS DECIMAL(7, 2)) AS mobile_per_100,
           CAST(round(internet_raw, 2) AS DECIMAL(6, 2)) AS internet_pct,
           'world_bank' AS source
    FROM fact_media
),
-- share sheets
ss AS (
    SELECT *, regexp_extract(file_name, '(?:^|/)([a-z_]+?)_\d+\.[A-Za-z]+$', 1) AS kind,
           upper(nullif(regexp_replace(code, '^\s+|\s+$', '', 'g'), '')) AS code_norm,
           CAST(trunc(TRY_CAST(regexp_replace(year, '^\s+|\s+$', '', 'g') AS DECIMAL(38, 6))) AS INTEGER) AS year_int,
           regexp_replace(entity, '^\s+|\s+$', '', 'g') AS ent
    FROM share_sheets
),
single AS (
    SELECT s.*, CASE kind WHEN 'christians' THEN 'Christianity' WHEN 'muslims' THEN 'Islam' ELSE 'Unaffiliated' END AS religion_name,
           CASE kind WHEN 'christians' THEN christians WHEN 'muslims' THEN muslims ELSE no_religion END AS share_raw
    FROM ss s WHERE kind IN ('christians', 'muslims', 'no_religion')
),
single_ok AS (
    SELECT s.*, coalesce(d.iso3, i2.iso3, CASE WHEN regexp_matches(s.code_norm, '^[A-Z]{3}$') THEN s.code_norm END) AS iso3,
           d.iso3 IS NULL AND i2.iso3 IS NULL AS created
    FROM single s LEFT JOIN (SELECT DISTINCT iso3 FROM dim_after_meta) d ON s.code_norm = d.iso3
    LEFT JOIN iso2_lookup i2 ON s.code_norm = i2.iso2
    WHERE s.code_norm IS NOT NULL AND length(s.code_norm) <= 3 AND s.year_int IS NOT NULL
      AND s.share_raw IS NOT NULL AND NOT isnan(s.share_raw)
),
single_win AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY iso3, religion_name, year_int
                                                ORDER BY landed_at DESC, file_name DESC, line_no DESC) AS k
                   FROM single_ok WHERE iso3 IS NOT NULL) WHERE k = 1
),
pop AS (
    SELECT ent, yr, pop FROM (
        SELECT regexp_replace(entity, '^\s+|\s+$', '', 'g') AS ent,
               CAST(trunc(TRY_CAST(regexp_replace(year, '^\s+|\s+$', '', 'g') AS DECIMAL(38, 6))) AS INTEGER) AS yr,
               CASE WHEN regexp_matches(regexp_replace(regexp_replace(population, ',', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
                    THEN CAST(trunc(CAST(regexp_replace(regexp_replace(population, ',', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(38, 6))) AS BIGINT) END AS pop,
               landed_at, file_name, line_no
        FROM population_rows)
    WHERE pop IS NOT NULL AND yr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ent, yr ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1
),
share_rows AS (
    SELECT w.iso3, w.religion_name, w.year_int AS year,
           CASE WHEN p.pop <> 0 AND w.share_raw <> 0 THEN
               CAST((CAST(p.pop AS HUGEINT) * CAST(CAST(CAST(w.share_raw AS VARCHAR) AS DECIMAL(18, 6)) * 1000000 AS HUGEINT)) // 100000000 AS BIGINT)
           END AS affiliated_count,
           CAST(round(CAST(CAST(w.share_raw AS VARCHAR) AS DECIMAL(18, 6)), 3) AS DECIMAL(6, 3)) AS affiliated_pct_country,
           p.pop AS country_total_pop
    FROM single_win w LEFT JOIN pop p ON w.ent = p.ent AND w.year_int = p.yr
),
share_countries AS (
    SELECT iso3, ent AS country_name, CAST(NULL AS VARCHAR) AS region, 4 AS job FROM (
        SELECT *, row_number() OVER (PARTITION BY iso3 ORDER BY landed_at, file_name, line_no) AS k
        FROM single_ok WHERE created AND iso3 IS NOT NULL) WHERE k = 1
),
-- country seed
seed AS (
    SELECT pf.*, m.religion_name, code AS iso3 FROM pf JOIN cat_map m ON pf.category = m.category
    WHERE figure_set = 'country_figures' AND code IS NOT NULL
),
seed_rows AS (
    SELECT iso3, religion_name, year,
           nullif(CAST(trunc(CAST(CAST(count_millions AS VARCHAR) AS DECIMAL(24, 9)) * 1000000) AS BIGINT), 0) AS affiliated_count,
           CAST(round(CAST(CAST(pct AS VARCHAR) AS DECIMAL(18, 6)), 2) AS DECIMAL(6, 3)) AS affiliated_pct_country
    FROM seed QUALIFY row_number() OVER (PARTITION BY iso3, religion_name, year ORDER BY rn DESC) = 1
),
seed_countries AS (
    SELECT iso3, entity_name AS country_name, CAST(NULL AS VARCHAR) AS region, 5 AS job
    FROM seed QUALIFY row_number() OVER (PARTITION BY iso3 ORDER BY rn) = 1
),
-- aggregate share
agg_ok AS (
    SELECT * FROM ss WHERE kind = 'aggregate' AND regexp_matches(code_norm, '^[A-Z]{3}$') AND year_int IS NOT NULL
      AND any_religion IS NOT NULL AND NOT isnan(any_religion)
),
agg_rows AS (
    SELECT code_norm AS iso3, 'Any Religion' AS religion_name, year_int AS year,
           CAST(round(CAST(CAST(any_religion AS VARCHAR) AS DECIMAL(18, 6)), 2) AS DECIMAL(6, 3)) AS affiliated_pct_country
    FROM agg_ok QUALIFY row_number() OVER (PARTITION BY code_norm, year_int ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1
),
agg_countries AS (
    SELECT code_norm AS iso3, ent AS country_name, CAST(NULL AS VARCHAR) AS region, 6 AS job
    FROM agg_ok QUALIFY row_number() OVER (PARTITION BY code_norm ORDER BY landed_at, file_name, line_no) = 1
),
dim_before_backfill AS (
    SELECT iso3, country_name FROM (
        SELECT iso3, country_name, job, row_number() OVER (PARTITION BY iso3 ORDER BY job) AS k FROM (
            SELECT iso3, country_name, job FROM kf_countries UNION ALL SELECT iso3, country_name, job FROM proj_countries
            UNION ALL SELECT iso3, country_name, 3 FROM meta UNION ALL SELECT iso3, country_name, job FROM share_countries
            UNION ALL SELECT iso3, country_name, job FROM seed_countries UNION ALL SELECT iso3, country_name, job FROM agg_countries))
    WHERE k = 1
),
-- regional backfill
bf AS (
    SELECT pf.*, coalesce(bn.iso3, bc.iso3, pf.code) AS iso3, bn.iso3 IS NULL AND bc.iso3 IS NULL AS created
    FROM pf LEFT JOIN (SELECT country_name, min(iso3) AS iso3 FROM dim_before_backfill GROUP BY 1) bn ON pf.entity_name = bn.country_name
    LEFT JOIN dim_before_backfill bc ON pf.code = bc.iso3
    WHERE figure_set = 'regional_backfill'
),
bf_rows AS (
    SELECT iso3, 'Christianity' AS religion_name, year,
           CAST(trunc(CAST(CAST(count_millions AS VARCHAR) AS DECIMAL(24, 9)) * 1000000) AS BIGINT) AS affiliated_count,
           CAST(round(CAST(CAST(pct AS VARCHAR) AS DECIMAL(18, 6)), 3) AS DECIMAL(6, 3)) AS affiliated_pct_country
    FROM bf QUALIFY row_number() OVER (PARTITION BY iso3, year ORDER BY rn) = 1
),
bf_new AS (
    SELECT * FROM bf_rows b WHERE NOT EXISTS (
        SELECT 1 FROM kf_rows k WHERE k.iso3 = b.iso3 AND k.religion_name = b.religion_name AND k.year = b.year)
),
bf_countries AS (
    SELECT iso3, entity_name AS country_name, entity_name AS region, 7 AS job
    FROM bf WHERE created QUALIFY row_number() OVER (PARTITION BY iso3 ORDER BY rn) = 1
),
-- multi-category sheets
multi_cells AS (
    SELECT m.*, u.col, u.val FROM ss m,
        (SELECT unnest(['christians', 'jews', 'muslims', 'hindus', 'buddhists', 'other_religions', 'no_religion']) AS col) c,
        LATERAL (SELECT c.col, CASE c.col WHEN 'christians' THEN m.christians WHEN 'jews' THEN m.jews WHEN 'muslims' THEN m.muslims
                 WHEN 'hindus' THEN m.hindus WHEN 'buddhists' THEN m.buddhists WHEN 'other_religions' THEN m.other_religions
                 ELSE m.no_religion END AS val) u
    WHERE m.kind = 'multi'
),
multi_ok AS (
    SELECT *, CASE col WHEN 'christians' THEN 'Christianity' WHEN 'jews' THEN 'Judaism' WHEN 'muslims' THEN 'Islam'
                       WHEN 'hindus' THEN 'Hinduism' WHEN 'buddhists' THEN 'Buddhism' WHEN 'other_religions' THEN 'Other Religion'
                       ELSE 'Unaffiliated' END AS religion_name
    FROM multi_cells WHERE length(code_norm) = 3 AND year_int IN (2010, 2050) AND val IS NOT NULL AND NOT isnan(val)
),
multi_rows AS (
    SELECT code_norm AS iso3, religion_name, year_int AS year,
           CAST(round(CAST(CAST(val AS VARCHAR) AS DECIMAL(18, 6)), 3) AS DECIMAL(6, 3)) AS affiliated_pct_country
    FROM multi_ok QUALIFY row_number() OVER (PARTITION BY code_norm, religion_name, year_int ORDER BY landed_at, file_name, line_no) = 1
),
multi_countries AS (
    SELECT code_norm AS iso3, ent AS country_name, CAST(NULL AS VARCHAR) AS region, 8 AS job
    FROM multi_ok QUALIFY row_number() OVER (PARTITION BY code_norm ORDER BY landed_at, file_name, line_no) = 1
),
-- final country dimension: first creating job wins, metadata updates attributes
created AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY iso3 ORDER BY job) AS k FROM (
            SELECT iso3, country_name, region, job FROM kf_countries UNION ALL SELECT * FROM proj_countries
            UNION ALL SELECT iso3, country_name, region, 3 FROM meta UNION ALL SELECT * FROM share_countries
            UNION ALL SELECT * FROM seed_countries UNION ALL SELECT * FROM agg_countries
            UNION ALL SELECT * FROM bf_countries UNION ALL SELECT * FROM multi_countries))
    WHERE k = 1
),
dim_country AS (
    SELECT c.iso3, c.country_name,
           CASE WHEN c.job <= 3 AND m.iso3 IS NOT NULL THEN coalesce(m.region, c.region) ELSE c.region END AS region,
           CAST(NULL AS VARCHAR) AS sub_region, m.iso2, m.wb_income_group
    FROM created c LEFT JOIN meta m ON c.iso3 = m.iso3
),
-- movement estimates
fact_movement AS (
    SELECT iso3, year, movement, any_value(adherents) AS adherents,
           CAST(round(CAST(CAST(any_value(pct_of_country_pop) AS VARCHAR) AS DECIMAL(18, 6)), 3) AS DECIMAL(6, 3)) AS pct_of_country_pop,
           CAST(round(CAST(CAST(any_value(pct_of_christians) AS VARCHAR) AS DECIMAL(18, 6)), 3) AS DECIMAL(6, 3)) AS pct_of_christians,
           source, any_value(notes) AS notes
    FROM movement_estimates WHERE iso3 IN (SELECT iso3 FROM dim_country)
    GROUP BY iso3, year, movement, source
),
-- survey microdata
sv_rows AS (
    SELECT source_file, row_in_file,
           CASE WHEN coalesce(b_country_alpha, CAST(a_year AS VARCHAR), CAST(a_wave AS VARCHAR), CAST(q173 AS VARCHAR),
                              CAST(q6a AS VARCHAR), CAST(q171 AS VARCHAR), CAST(w_weight AS VARCHAR)) IS NOT NULL THEN 'current'
                WHEN coalesce(s003, CAST(s020 AS VARCHAR), CAST(s002vs AS VARCHAR), CAST(a006 AS VARCHAR), CAST(f034 AS VARCHAR),
                              CAST(f028 AS VARCHAR), CAST(s017 AS VARCHAR)) IS NOT NULL THEN 'longitudinal'
                WHEN coalesce(country_alpha, CAST("year" AS VARCHAR), CAST(v9 AS VARCHAR), CAST(v185 AS VARCHAR),
                              CAST(v186 AS VARCHAR), CAST(weight_w AS VARCHAR)) IS NOT NULL THEN 'legacy' END AS layout,
           b_country_alpha, a_year, a_wave, q173, q6a, q171, s003, s020, s002vs, a006, f034, f028,
           country_alpha, "year" AS legacy_year, v9, v185, v186
    FROM respondents
),
sv AS (
    SELECT source_file, row_in_file, layout,
           CASE layout WHEN 'current' THEN b_country_alpha WHEN 'longitudinal' THEN s003 WHEN 'legacy' THEN country_alpha END AS craw,
           CASE layout WHEN 'current' THEN a_year WHEN 'longitudinal' THEN s020 WHEN 'legacy' THEN legacy_year END AS year,
           coalesce(CASE layout WHEN 'current' THEN a_wave WHEN 'longitudinal' THEN s002vs END, 0) AS wave,
           CASE layout WHEN 'current' THEN q173 WHEN 'longitudinal' THEN a006 WHEN 'legacy' THEN v9 END AS imp,
           CASE layout WHEN 'current' THEN q6a WHEN 'longitudinal' THEN f034 WHEN 'legacy' THEN v185 END AS per,
           CASE layout WHEN 'current' THEN q171 WHEN 'longitudinal' THEN f028 WHEN 'legacy' THEN v186 END AS att
    FROM sv_rows QUALIFY row_number() OVER (PARTITION BY source_file, row_in_file ORDER BY source_file) = 1
),
sv_ok AS (
    SELECT s.*, d.iso3 FROM (
        SELECT *, CASE upper(nullif(regexp_replace(craw, '^\s+|\s+$', '', 'g'), ''))
                      WHEN 'ROM' THEN 'ROU' WHEN 'SCG' THEN 'SRB'
                      ELSE upper(nullif(regexp_replace(craw, '^\s+|\s+$', '', 'g'), '')) END AS ctry FROM sv) s
    JOIN dim_country d ON s.ctry = d.iso3
    WHERE s.year IS NOT NULL
),
sv_file AS (
    SELECT source_file, iso3, year, wave, count(*) AS n,
           count(*) FILTER (WHERE imp > 0) AS imp_v, count(*) FILTER (WHERE imp = 1) AS imp1,
           count(*) FILTER (WHERE imp = 2) AS imp2, count(*) FILTER (WHERE imp = 3) AS imp3,
           count(*) FILTER (WHERE imp = 4) AS imp4,
           count(*) FILTER (WHERE att > 0) AS att_v, count(*) FILTER (WHERE att = 1) AS att1,
           count(*) FILTER (WHERE att IN (1, 2)) AS att12,
           count(*) FILTER (WHERE per > 0) AS per_v, count(*) FILTER (WHERE per = 1) AS per1,
           count(*) FILTER (WHERE per = 3) AS per3
    FROM sv_ok GROUP BY ALL
),
sv_pct AS (
    SELECT source_file, iso3, year, wave, n,
           CASE WHEN imp_v > 0 THEN CAST(((2 * 10000 * CAST(imp1 AS HUGEINT) + imp_v) // (2 * imp_v)) / 100 AS DECIMAL(5, 2)) END AS vi,
           CASE WHEN imp_v > 0 THEN CAST(((2 * 10000 * CAST(imp2 AS HUGEINT) + imp_v) // (2 * imp_v)) / 100 AS DECIMAL(5, 2)) END AS ri,
           CASE WHEN imp_v > 0 THEN CAST(((2 * 10000 * CAST(imp3 AS HUGEINT) + imp_v) // (2 * imp_v)) / 100 AS DECIMAL(5, 2)) END AS nv,
           CASE WHEN imp_v > 0 THEN CAST(((2 * 10000 * CAST(imp4 AS HUGEINT) + imp_v) // (2 * imp_v)) / 100 AS DECIMAL(5, 2)) END AS na,
           CASE WHEN att_v > 0 THEN CAST(((2 * 10000 * CAST(att1 AS HUGEINT) + att_v) // (2 * att_v)) / 100 AS DECIMAL(5, 2)) END AS wk,
           CASE WHEN att_v > 0 THEN CAST(((2 * 10000 * CAST(att12 AS HUGEINT) + att_v) // (2 * att_v)) / 100 AS DECIMAL(5, 2)) END AS mo,
           CASE WHEN per_v > 0 THEN CAST(((2 * 10000 * CAST(per1 AS HUGEINT) + per_v) // (2 * per_v)) / 100 AS DECIMAL(5, 2)) END AS sr,
           CASE WHEN per_v > 0 THEN CAST(((2 * 10000 * CAST(per3 AS HUGEINT) + per_v) // (2 * per_v)) / 100 AS DECIMAL(5, 2)) END AS ca
    FROM sv_file
),
fact_survey AS (
    SELECT iso3, year, wave,
           (array_agg(vi ORDER BY source_file DESC) FILTER (WHERE vi IS NOT NULL))[1] AS pct_religion_very_important,
           (array_agg(ri ORDER BY source_file))[1] AS pct_religion_rather_important,
           (array_agg(nv ORDER BY source_file))[1] AS pct_religion_not_very,
           (array_agg(na ORDER BY source_file))[1] AS pct_religion_not_at_all,
           (array_agg(wk ORDER BY source_file DESC) FILTER (WHERE wk IS NOT NULL))[1] AS pct_attend_weekly,
           (array_agg(mo ORDER BY source_file))[1] AS pct_attend_monthly,
           (array_agg(sr ORDER BY source_file DESC) FILTER (WHERE sr IS NOT NULL))[1] AS pct_self_religious,
           (array_agg(ca ORDER BY source_file DESC) FILTER (WHERE ca IS NOT NULL))[1] AS pct_convinced_atheist,
           CAST((array_agg(n ORDER BY source_file))[1] AS INTEGER) AS sample_size
    FROM sv_pct GROUP BY iso3, year, wave
),
-- years and the population fact
dim_year AS (
    SELECT year, bool_or(proj) AS is_projection FROM (
        SELECT year, year IN (2030, 2050) AS proj FROM seed_years
        UNION ALL SELECT year, false FROM fact_media_pen
        UNION ALL SELECT year, false FROM fact_survey
        UNION ALL SELECT year, year IN (2030, 2050) FROM fact_movement
        UNION ALL SELECT year, year IN (2030, 2050) FROM share_rows
        UNION ALL SELECT year, year = 2050 FROM seed_rows
        UNION ALL SELECT year, year IN (2030, 2050) FROM agg_rows
        UNION ALL SELECT year, year IN (2030, 2050) FROM bf_new
        UNION ALL SELECT year, year IN (2030, 2050) FROM multi_rows)
    GROUP BY year
),
fact_pop AS (
    SELECT p.*, y.is_projection AS year_flag FROM (
        SELECT iso3, religion_name, year, affiliated_count, affiliated_pct_country, CAST(NULL AS BIGINT) AS country_total_pop,
               'pew_key_figures' AS source, year IN (2030, 2050) AS is_projection FROM kf_rows
        UNION ALL SELECT iso3, religion_name, year, affiliated_count, CAST(NULL AS DECIMAL(6, 3)), NULL, 'pew_2015',
               year IN (2030, 2050) FROM proj_rows
        UNION ALL SELECT iso3, religion_name, year, affiliated_count, affiliated_pct_country, country_total_pop, 'owid_pew',
               year IN (2030, 2050) FROM share_rows
        UNION ALL SELECT iso3, religion_name, year, affiliated_count, affiliated_pct_country, NULL, 'pew_2015_seed',
               year = 2050 FROM seed_rows
        UNION ALL SELECT iso3, religion_name, year, NULL, affiliated_pct_country, NULL, 'owid_pew_aggregate',
               year IN (2030, 2050) FROM agg_rows
        UNION ALL SELECT iso3, religion_name, year, affiliated_count, affiliated_pct_country, NULL, 'pew_key_figures',
               year IN (2030, 2050) FROM bf_new
        UNION ALL SELECT iso3, religion_name, year, NULL, affiliated_pct_country, NULL, 'owid_multi_religion',
               year IN (2030, 2050) FROM multi_rows) p
    LEFT JOIN dim_year y ON p.year = y.year
),
pop_full AS (
    SELECT f.*, c.country_name, c.region, c.sub_region, r.religion_family, r.propagation_model
    FROM fact_pop f LEFT JOIN dim_country c ON f.iso3 = c.iso3 LEFT JOIN dim_religion r ON f.religion_name = r.religion_name
),
media_full AS (
    SELECT m.*, c.country_name, c.region, c.sub_region FROM fact_media_pen m LEFT JOIN dim_country c ON m.iso3 = c.iso3
),
survey_full AS (
    SELECT s.*, c.country_name, c.region FROM fact_survey s LEFT JOIN dim_country c ON s.iso3 = c.iso3
)
