-- Columns of card_payments with missing values, ranked for a chart.
WITH m AS (
  SELECT 0 AS pos, 'txn_ref' AS column_name, count(*) FILTER (WHERE txn_ref IS NULL) AS missing_count, count(*) AS n FROM card_payments
  UNION ALL
  SELECT 1 AS pos, 'merchant_id' AS column_name, count(*) FILTER (WHERE merchant_id IS NULL) AS missing_count, count(*) AS n FROM card_payments
  UNION ALL
  SELECT 2 AS pos, 'card_hash' AS column_name, count(*) FILTER (WHERE card_hash IS NULL) AS missing_count, count(*) AS n FROM card_payments
  UNION ALL
  SELECT 3 AS pos, 'txn_time' AS column_name, count(*) FILTER (WHERE txn_time IS NULL) AS missing_count, count(*) AS n FROM card_payments
  UNION ALL
  SELECT 4 AS pos, 'ingest_ts' AS column_name, count(*) FILTER (WHERE ingest_ts IS NULL) AS missing_count, count(*) AS n FROM card_payments
  UNION ALL
  SELECT 5 AS pos, 'txn_value' AS column_name, count(*) FILTER (WHERE txn_value IS NULL OR isnan(txn_value)) AS missing_count, count(*) AS n FROM card_payments
  UNION ALL
  SELECT 6 AS pos, 'currency' AS column_name, count(*) FILTER (WHERE currency IS NULL) AS missing_count, count(*) AS n FROM card_payments
  UNION ALL
  SELECT 7 AS pos, 'channel' AS column_name, count(*) FILTER (WHERE channel IS NULL) AS missing_count, count(*) AS n FROM card_payments
  UNION ALL
  SELECT 8 AS pos, 'merchant_category' AS column_name, count(*) FILTER (WHERE merchant_category IS NULL) AS missing_count, count(*) AS n FROM card_payments
  UNION ALL
  SELECT 9 AS pos, 'country' AS column_name, count(*) FILTER (WHERE country IS NULL) AS missing_count, count(*) AS n FROM card_payments
  UNION ALL
  SELECT 10 AS pos, 'is_international' AS column_name, count(*) FILTER (WHERE is_international IS NULL) AS missing_count, count(*) AS n FROM card_payments
  UNION ALL
  SELECT 11 AS pos, 'installments' AS column_name, count(*) FILTER (WHERE installments IS NULL) AS missing_count, count(*) AS n FROM card_payments
  UNION ALL
  SELECT 12 AS pos, 'customer_age' AS column_name, count(*) FILTER (WHERE customer_age IS NULL) AS missing_count, count(*) AS n FROM card_payments
  UNION ALL
  SELECT 13 AS pos, 'tenure_days' AS column_name, count(*) FILTER (WHERE tenure_days IS NULL) AS missing_count, count(*) AS n FROM card_payments
  UNION ALL
  SELECT 14 AS pos, 'posted_on' AS column_name, count(*) FILTER (WHERE posted_on IS NULL) AS missing_count, count(*) AS n FROM card_payments
  UNION ALL
  SELECT 15 AS pos, 'device' AS column_name, count(*) FILTER (WHERE device IS NULL) AS missing_count, count(*) AS n FROM card_payments
  UNION ALL
  SELECT 16 AS pos, 'risk_flags' AS column_name, count(*) FILTER (WHERE risk_flags IS NULL) AS missing_count, count(*) AS n FROM card_payments
  UNION ALL
  SELECT 17 AS pos, 'promo_code' AS column_name, count(*) FILTER (WHERE promo_code IS NULL) AS missing_count, count(*) AS n FROM card_payments
  UNION ALL
  SELECT 18 AS pos, 'batch_code' AS column_name, count(*) FILTER (WHERE batch_code IS NULL) AS missing_count, count(*) AS n FROM card_payments
  UNION ALL
  SELECT 19 AS pos, 'legacy_score' AS column_name, count(*) FILTER (WHERE legacy_score IS NULL OR isnan(legacy_score)) AS missing_count, count(*) AS n FROM card_payments
  UNION ALL
  SELECT 20 AS pos, 'note' AS column_name, count(*) FILTER (WHERE note IS NULL) AS missing_count, count(*) AS n FROM card_payments
  UNION ALL
  SELECT 21 AS pos, 'disputed' AS column_name, count(*) FILTER (WHERE disputed IS NULL) AS missing_count, count(*) AS n FROM card_payments
  UNION ALL
  SELECT 22 AS pos, 'fraud' AS column_name, count(*) FILTER (WHERE fraud IS NULL) AS missing_count, count(*) AS n FROM card_payments
)
SELECT column_name, missing_count, round(100.0 * missing_count / n, 2) AS missing_pct,
       CASE WHEN round(100.0 * missing_count / n, 2) > 50 THEN 'high'
            WHEN round(100.0 * missing_count / n, 2) > 20 THEN 'medium' ELSE 'low' END AS band,
       CAST(row_number() OVER (ORDER BY missing_count DESC, pos) AS INTEGER) AS rank
FROM m WHERE missing_count > 0
