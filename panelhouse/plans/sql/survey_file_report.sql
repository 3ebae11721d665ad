-- survey_file_report: reference result over the star tables (see star_tables.sql)
SELECT source_file, max(layout) AS layout, count(*) AS lines,
       count(*) FILTER (WHERE ctry IS NULL) AS no_country,
       count(*) FILTER (WHERE ctry IS NOT NULL AND year IS NULL) AS no_year,
       count(*) FILTER (WHERE ctry IS NOT NULL AND year IS NOT NULL AND NOT known) AS unknown_country,
       count(*) FILTER (WHERE ctry IS NOT NULL AND year IS NOT NULL AND known) AS loaded
FROM (SELECT v.*, v.ctry IN (SELECT iso3 FROM dim_country) AS known
      FROM (SELECT *, CASE upper(nullif(regexp_replace(craw, '^\s+|\s+$', '', 'g'), ''))
                          WHEN 'ROM' THEN 'ROU' WHEN 'SCG' THEN 'SRB'
                          ELSE upper(nullif(regexp_replace(craw, '^\s+|\s+$', '', 'g'), '')) END AS ctry
            FROM sv) v)
GROUP BY source_file
