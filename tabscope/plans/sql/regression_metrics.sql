-- Errors of assessed_value as an estimate of price.
WITH r AS (
  SELECT price AS a, assessed_value AS p FROM home_listings
  WHERE price IS NOT NULL AND NOT isnan(price) AND assessed_value IS NOT NULL AND NOT isnan(assessed_value)
)
SELECT round(sqrt(avg((p - a) * (p - a))), 4) AS rmse, round(avg((p - a) * (p - a)), 4) AS mse,
       round(avg(abs(p - a)), 4) AS mae,
       round(1 - sum((p - a) * (p - a)) / (var_pop(a) * count(*)), 4) AS r2, count(*) AS n
FROM r
