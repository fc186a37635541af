-- Full value counts of integer columns with at most 20 distinct values.
WITH v AS (
  SELECT 'card_payments' AS table_name, 'merchant_id' AS column_name, CAST(merchant_id AS BIGINT) AS v FROM card_payments WHERE merchant_id IS NOT NULL
  UNION ALL
  SELECT 'card_payments' AS table_name, 'installments' AS column_name, CAST(installments AS BIGINT) AS v FROM card_payments WHERE installments IS NOT NULL
  UNION ALL
  SELECT 'card_payments' AS table_name, 'customer_age' AS column_name, CAST(customer_age AS BIGINT) AS v FROM card_payments WHERE customer_age IS NOT NULL
  UNION ALL
  SELECT 'card_payments' AS table_name, 'tenure_days' AS column_name, CAST(tenure_days AS BIGINT) AS v FROM card_payments WHERE tenure_days IS NOT NULL
  UNION ALL
  SELECT 'card_payments' AS table_name, 'disputed' AS column_name, CAST(disputed AS BIGINT) AS v FROM card_payments WHERE disputed IS NOT NULL
  UNION ALL
  SELECT 'card_payments' AS table_name, 'fraud' AS column_name, CAST(fraud AS BIGINT) AS v FROM card_payments WHERE fraud IS NOT NULL
  UNION ALL
  SELECT 'home_listings' AS table_name, 'listing_id' AS column_name, CAST(listing_id AS BIGINT) AS v FROM home_listings WHERE listing_id IS NOT NULL
  UNION ALL
  SELECT 'home_listings' AS table_name, 'rooms' AS column_name, CAST(rooms AS BIGINT) AS v FROM home_listings WHERE rooms IS NOT NULL
  UNION ALL
  SELECT 'home_listings' AS table_name, 'year_built' AS column_name, CAST(year_built AS BIGINT) AS v FROM home_listings WHERE year_built IS NOT NULL
), c AS (
  SELECT table_name, column_name, v, count(*) AS count FROM v GROUP BY 1, 2, 3
), d AS (
  SELECT *, count(*) OVER (PARTITION BY table_name, column_name) AS k,
         sum(count) OVER (PARTITION BY table_name, column_name) AS nn
  FROM c
)
SELECT table_name, column_name, CAST(v AS VARCHAR) AS value, count, round(100.0 * count / nn, 2) AS pct,
       CAST(row_number() OVER (PARTITION BY table_name, column_name ORDER BY v) AS INTEGER) AS sort_order
FROM d WHERE k <= 20
