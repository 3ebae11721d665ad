-- load_entity_metadata: reference result over the star tables (see star_tables.sql)
SELECT iso3, iso2, country_name, region, wb_income_group FROM dim_country WHERE iso3 IN (SELECT iso3 FROM meta)
