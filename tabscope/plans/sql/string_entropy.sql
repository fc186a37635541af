-- Distinct count, mode and natural-log entropy of each text column.
WITH v AS (
  SELECT 'card_payments' AS table_name, 'txn_ref' AS column_name, txn_ref AS value FROM card_payments
  UNION ALL
  SELECT 'card_payments' AS table_name, 'card_hash' AS column_name, card_hash AS value FROM card_payments
  UNION ALL
  SELECT 'card_payments' AS table_name, 'currency' AS column_name, currency AS value FROM card_payments
  UNION ALL
  SELECT 'card_payments' AS table_name, 'channel' AS column_name, channel AS value FROM card_payments
  UNION ALL
  SELECT 'card_payments' AS table_name, 'merchant_category' AS column_name, merchant_category AS value FROM card_payments
  UNION ALL
  SELECT 'card_payments' AS table_name, 'country' AS column_name, country AS value FROM card_payments
  UNION ALL
  SELECT 'card_payments' AS table_name, 'posted_on' AS column_name, posted_on AS value FROM card_payments
  UNION ALL
  SELECT 'card_payments' AS table_name, 'promo_code' AS column_name, promo_code AS value FROM card_payments
  UNION ALL
  SELECT 'card_payments' AS table_name, 'batch_code' AS column_name, batch_code AS value FROM card_payments
  UNION ALL
  SELECT 'card_payments' AS table_name, 'note' AS column_name, note AS value FROM card_payments
  UNION ALL
  SELECT 'home_listings' AS table_name, 'city' AS column_name, city AS value FROM home_listings
  UNION ALL
  SELECT 'home_listings' AS table_name, 'district' AS column_name, district AS value FROM home_listings
  UNION ALL
  SELECT 'home_listings' AS table_name, 'energy_label' AS column_name, energy_label AS value FROM home_listings
  UNION ALL
  SELECT 'home_listings' AS table_name, 'available_from' AS column_name, available_from AS value FROM home_listings
  UNION ALL
  SELECT 'home_listings' AS table_name, 'description' AS column_name, description AS value FROM home_listings
  UNION ALL
  SELECT 'home_listings' AS table_name, 'agent_code' AS column_name, agent_code AS value FROM home_listings
), c AS (
  SELECT table_name, column_name, value, count(*) AS cnt FROM v WHERE value IS NOT NULL GROUP BY 1, 2, 3
), t AS (
  SELECT table_name, column_name, count(*) AS distinct_count, sum(cnt) AS nn FROM c GROUP BY 1, 2
), e AS (
  SELECT c.table_name, c.column_name, -sum(c.cnt * 1.0 / t.nn * ln(c.cnt * 1.0 / t.nn)) AS ent
  FROM c JOIN t USING (table_name, column_name) GROUP BY 1, 2
), m AS (
  SELECT table_name, column_name, value AS mode, cnt AS mode_count FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name, column_name ORDER BY cnt DESC, value) AS r FROM c)
  WHERE r = 1
), cols AS (SELECT DISTINCT table_name, column_name FROM v)
SELECT cols.table_name, cols.column_name, coalesce(t.distinct_count, 0) AS distinct_count, m.mode,
       m.mode_count, coalesce(round(e.ent, 4), 0.0) AS entropy
FROM cols LEFT JOIN t USING (table_name, column_name) LEFT JOIN e USING (table_name, column_name)
LEFT JOIN m USING (table_name, column_name)
