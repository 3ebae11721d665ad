-- linear_trend: reference result over the star tables (see star_tables.sql)
SELECT CASE WHEN n >= 2 AND vx > 0 THEN slope END AS slope, CASE WHEN n >= 2 AND vx > 0 THEN intercept END AS intercept,
 CASE WHEN n >= 2 AND vx > 0 THEN r * r END AS r2, n
FROM (SELECT count(*) AS n, var_pop(x) AS vx, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, corr(x, y) AS r
      FROM (SELECT CAST(avg_mobile AS DOUBLE) AS x, CAST(christian_pct AS DOUBLE) AS y FROM (SELECT p.country_name, p.iso3, p.region, p.affiliated_pct_country AS christian_pct, p.affiliated_count AS christian_count,
   b.avg_mobile, b.avg_tv, b.avg_internet
 FROM pop_full p JOIN (SELECT iso3, CASE WHEN count(mobile_per_100) > 0 THEN CAST(sign(CAST(sum(mobile_per_100) * 100 AS HUGEINT)) * ((2 * abs(CAST(CAST(sum(mobile_per_100) * 100 AS HUGEINT) AS HUGEINT)) * 10 + (count(mobile_per_100) * 100)) // (2 * (count(mobile_per_100) * 100))) / 10 AS DECIMAL(38, 1)) END AS avg_mobile, CASE WHEN count(tv_per_100) > 0 THEN CAST(sign(CAST(sum(tv_per_100) * 100 AS HUGEINT)) * ((2 * abs(CAST(CAST(sum(tv_per_100) * 100 AS HUGEINT) AS HUGEINT)) * 10 + (count(tv_per_100) * 100)) // (2 * (count(tv_per_100) * 100))) / 10 AS DECIMAL(38, 1)) END AS avg_tv,
   CASE WHEN count(internet_pct) > 0 THEN CAST(sign(CAST(sum(internet_pct) * 100 AS HUGEINT)) * ((2 * abs(CAST(CAST(sum(internet_pct) * 100 AS HUGEINT) AS HUGEINT)) * 10 + (count(internet_pct) * 100)) // (2 * (count(internet_pct) * 100))) / 10 AS DECIMAL(38, 1)) END AS avg_internet FROM fact_media_pen WHERE year BETWEEN 2008 AND 2012 GROUP BY iso3) b ON p.iso3 = b.iso3
 WHERE p.source = 'pew_2015_seed' AND p.religion_name = 'Christianity' AND p.year = 2010 AND p.affiliated_pct_country IS NOT NULL
   AND b.avg_mobile IS NOT NULL)))
