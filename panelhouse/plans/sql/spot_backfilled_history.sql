-- spot_backfilled_history: reference result over the star tables (see star_tables.sql)
SELECT country_name, iso3, year, CAST(sign(affiliated_count) * ((2 * abs(CAST(affiliated_count AS HUGEINT)) * 1 + (1000000)) // (2 * (1000000))) / 1 AS DECIMAL(38, 0)) AS millions, affiliated_pct_country FROM pop_full
WHERE source = 'pew_key_figures' AND religion_name = 'Christianity' AND year IN (1910, 1970) AND iso3 <> 'WLD'
