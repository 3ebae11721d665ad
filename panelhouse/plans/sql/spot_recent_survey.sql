-- spot_recent_survey: reference result over the star tables (see star_tables.sql)
SELECT iso3, region, year, wave, pct_religion_very_important, pct_attend_weekly, pct_convinced_atheist FROM survey_full
ORDER BY year DESC, iso3, wave LIMIT 10
