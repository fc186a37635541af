-- area_m2 and price scaled to [0, 1] over their non-missing values.
WITH c AS (
  SELECT listing_id, listed_at, CASE WHEN isnan(area_m2) THEN NULL ELSE area_m2 END AS a,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS p
  FROM home_listings
), s AS (SELECT min(a) AS a0, max(a) AS a1, min(p) AS p0, max(p) AS p1 FROM c)
SELECT listing_id, listed_at,
       CASE WHEN a IS NULL THEN NULL WHEN a1 = a0 THEN 0.0 ELSE (a - a0) / (a1 - a0) END AS area_m2,
       CASE WHEN p IS NULL THEN NULL WHEN p1 = p0 THEN 0.0 ELSE (p - p0) / (p1 - p0) END AS price
FROM c, s
