-- load_survey: reference result over the star tables (see star_tables.sql)
SELECT iso3, year, wave, pct_religion_very_important, pct_religion_rather_important, pct_religion_not_very, pct_religion_not_at_all, pct_attend_weekly, pct_attend_monthly, pct_self_religious, pct_convinced_atheist, sample_size FROM fact_survey
