-- Five most frequent values of each text column of card_payments.
WITH v AS (
  SELECT 'txn_ref' AS column_name, txn_ref AS value FROM card_payments WHERE txn_ref IS NOT NULL
  UNION ALL
  SELECT 'card_hash' AS column_name, card_hash AS value FROM card_payments WHERE card_hash IS NOT NULL
  UNION ALL
  SELECT 'currency' AS column_name, currency AS value FROM card_payments WHERE currency IS NOT NULL
  UNION ALL
  SELECT 'channel' AS column_name, channel AS value FROM card_payments WHERE channel IS NOT NULL
  UNION ALL
  SELECT 'merchant_category' AS column_name, merchant_category AS value FROM card_payments WHERE merchant_category IS NOT NULL
  UNION ALL
  SELECT 'country' AS column_name, country AS value FROM card_payments WHERE country IS NOT NULL
  UNION ALL
  SELECT 'posted_on' AS column_name, posted_on AS value FROM card_payments WHERE posted_on IS NOT NULL
  UNION ALL
  SELECT 'promo_code' AS column_name, promo_code AS value FROM card_payments WHERE promo_code IS NOT NULL
  UNION ALL
  SELECT 'batch_code' AS column_name, batch_code AS value FROM card_payments WHERE batch_code IS NOT NULL
  UNION ALL
  SELECT 'note' AS column_name, note AS value FROM card_payments WHERE note IS NOT NULL
), c AS (
  SELECT column_name, value, count(*) AS count FROM v GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS rank,
         sum(count) OVER (PARTITION BY column_name) AS nn
  FROM c
)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, count, round(100.0 * count / nn, 2) AS pct
FROM r WHERE rank <= 5
