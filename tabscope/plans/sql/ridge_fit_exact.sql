-- Ridge fit of price on area_m2 with penalty 1 and a free intercept.
WITH r AS (
  SELECT CASE WHEN isnan(price) THEN NULL ELSE price END AS y,
         CASE WHEN isnan(area_m2) THEN NULL ELSE area_m2 END AS x
  FROM home_listings
), s AS (
  SELECT regr_sxy(y, x) AS sxy, regr_sxx(y, x) AS sxx, regr_avgx(y, x) AS mx, regr_avgy(y, x) AS my,
         regr_count(y, x) AS n
  FROM r
)
SELECT sxy / (sxx + 1.0) AS slope, my - sxy / (sxx + 1.0) * mx AS intercept, CAST(n AS BIGINT) AS n FROM s
