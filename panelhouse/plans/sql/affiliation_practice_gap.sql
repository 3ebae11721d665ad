-- affiliation_practice_gap: reference result over the star tables (see star_tables.sql)
SELECT p.iso3, p.region, p.affiliated_pct_country AS affiliated_pct, s.year AS survey_year, s.wave,
       s.pct_attend_weekly AS weekly_pct, s.pct_religion_very_important AS very_important_pct,
       p.affiliated_pct_country - s.pct_attend_weekly AS practice_gap
FROM pop_full p
JOIN (SELECT * FROM fact_survey WHERE pct_attend_weekly IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY iso3 ORDER BY year DESC, wave DESC) = 1) s ON p.iso3 = s.iso3
WHERE p.source = 'owid_pew_aggregate' AND p.religion_name = 'Any Religion' AND p.year = 2020
  AND p.affiliated_pct_country IS NOT NULL
