-- Fifteen most frequent values of merchant_category, country and currency.
WITH v AS (
  SELECT 'merchant_category' AS column_name, merchant_category AS value FROM card_payments WHERE merchant_category IS NOT NULL
  UNION ALL
  SELECT 'country' AS column_name, country AS value FROM card_payments WHERE country IS NOT NULL
  UNION ALL
  SELECT 'currency' AS column_name, currency AS value FROM card_payments WHERE currency IS NOT NULL
), c AS (
  SELECT column_name, value, count(*) AS count FROM v GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS rank FROM c
)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, count FROM r WHERE rank <= 15
