-- Numeric statistics of every integer and float column of card_payments.
WITH long AS (
  SELECT 0 AS pos, 'merchant_id' AS column_name, CAST(merchant_id AS DOUBLE) AS x FROM card_payments
  UNION ALL
  SELECT 1 AS pos, 'txn_value' AS column_name, CASE WHEN isnan(txn_value) THEN NULL ELSE CAST(txn_value AS DOUBLE) END AS x FROM card_payments
  UNION ALL
  SELECT 2 AS pos, 'installments' AS column_name, CAST(installments AS DOUBLE) AS x FROM card_payments
  UNION ALL
  SELECT 3 AS pos, 'customer_age' AS column_name, CAST(customer_age AS DOUBLE) AS x FROM card_payments
  UNION ALL
  SELECT 4 AS pos, 'tenure_days' AS column_name, CAST(tenure_days AS DOUBLE) AS x FROM card_payments
  UNION ALL
  SELECT 5 AS pos, 'legacy_score' AS column_name, CASE WHEN isnan(legacy_score) THEN NULL ELSE CAST(legacy_score AS DOUBLE) END AS x FROM card_payments
  UNION ALL
  SELECT 6 AS pos, 'disputed' AS column_name, CAST(disputed AS DOUBLE) AS x FROM card_payments
  UNION ALL
  SELECT 7 AS pos, 'fraud' AS column_name, CAST(fraud AS DOUBLE) AS x FROM card_payments
), m AS (
  SELECT pos, column_name, count(*) AS rows_all, count(x) AS n, min(x) AS mn, max(x) AS mx, avg(x) AS mean,
         stddev_samp(x) AS sd, var_pop(x) AS m2, count(DISTINCT CASE WHEN x = 0 THEN 0.0 ELSE x END) AS uniq,
         quantile_cont(x, 0.05) AS p5, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
         quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95,
         count(*) FILTER (WHERE x = 0) AS zeros, count(*) FILTER (WHERE x < 0) AS negs
  FROM long GROUP BY pos, column_name
), c AS (
  SELECT l.pos, avg(power(l.x - m.mean, 3)) AS m3, avg(power(l.x - m.mean, 4)) AS m4
  FROM long l JOIN m USING (pos) WHERE l.x IS NOT NULL GROUP BY l.pos
)
SELECT column_name, CAST(rows_all - n AS BIGINT) AS missing_count,
       round(100.0 * (rows_all - n) / rows_all, 2) AS missing_pct, CAST(uniq AS BIGINT) AS unique_count,
       mn AS min, mx AS max, mean, round(sd, 4) AS std,
       round(p5, 4) AS p5, round(p25, 4) AS p25, round(p50, 4) AS p50, round(p75, 4) AS p75, round(p95, 4) AS p95,
       CASE WHEN n < 3 THEN NULL WHEN m2 = 0 THEN 0.0
            ELSE round(sqrt(n * (n - 1.0)) / (n - 2.0) * (m3 / power(m2, 1.5)), 4) END AS skewness,
       CASE WHEN n < 4 THEN NULL WHEN m2 = 0 THEN 0.0
            ELSE round((n - 1.0) / ((n - 2.0) * (n - 3.0)) * ((n + 1.0) * (m4 / (m2 * m2) - 3.0) + 6.0), 4) END
         AS kurtosis,
       CASE WHEN sd IS NULL OR mean = 0 OR mean IS NULL THEN 0.0 ELSE abs(round(sd, 4) / mean) END AS cv,
       round(round(p75, 4) - round(p25, 4), 4) AS iqr, CAST(zeros AS BIGINT) AS zeros_count,
       CAST(negs AS BIGINT) AS negative_count
FROM m LEFT JOIN c USING (pos)
ORDER BY pos
