-- Numeric gaps of home_listings filled with exact medians (as double).
WITH c AS (
  SELECT listing_id, listed_at, CASE WHEN isnan(area_m2) THEN NULL ELSE area_m2 END AS area_m2,
         CAST(rooms AS DOUBLE) AS rooms, CAST(year_built AS DOUBLE) AS year_built,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS price
  FROM home_listings
), m AS (
  SELECT median(area_m2) AS a, median(rooms) AS r, median(year_built) AS y, median(price) AS p FROM c
)
SELECT listing_id, listed_at, coalesce(area_m2, a) AS area_m2, coalesce(rooms, r) AS rooms,
       coalesce(year_built, y) AS year_built, coalesce(price, p) AS price
FROM c, m
