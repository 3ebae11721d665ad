-- survey_change_by_country: reference result over the star tables (see star_tables.sql)
SELECT iso3, wave, year, previous_wave, previous_year, pct_religion_very_important - previous_important AS very_important_change,
       pct_attend_weekly - previous_weekly AS weekly_change, pct_convinced_atheist - previous_atheist AS atheist_change
FROM (SELECT *, lag(wave) OVER w AS previous_wave, lag(year) OVER w AS previous_year,
             lag(pct_religion_very_important) OVER w AS previous_important,
             lag(pct_attend_weekly) OVER w AS previous_weekly, lag(pct_convinced_atheist) OVER w AS previous_atheist
      FROM (SELECT * FROM fact_survey WHERE wave <> 0
            QUALIFY row_number() OVER (PARTITION BY iso3, wave ORDER BY sample_size DESC, year DESC) = 1)
      WINDOW w AS (PARTITION BY iso3 ORDER BY wave))
WHERE previous_wave IS NOT NULL
