-- Least squares fit of price on area_m2.
WITH r AS (
  SELECT CASE WHEN isnan(price) THEN NULL ELSE price END AS y,
         CASE WHEN isnan(area_m2) THEN NULL ELSE area_m2 END AS x
  FROM home_listings
)
SELECT regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r2,
       CAST(regr_count(y, x) AS BIGINT) AS n
FROM r
