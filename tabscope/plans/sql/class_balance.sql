-- Class counts of fraud with imbalance ratio, severity and strategy.
WITH c AS (
  SELECT CAST(fraud AS VARCHAR) AS class_value, count(*) AS count
  FROM card_payments WHERE fraud IS NOT NULL GROUP BY 1
), r AS (
  SELECT round(max(count) * 1.0 / min(count), 1) AS ratio FROM c
)
SELECT class_value, count,
       CAST(row_number() OVER (ORDER BY count DESC, class_value) AS INTEGER) AS rank,
       r.ratio AS imbalance_ratio,
       CASE WHEN r.ratio < 1.5 THEN 'none' WHEN r.ratio < 3 THEN 'mild'
            WHEN r.ratio < 10 THEN 'moderate' ELSE 'severe' END AS severity,
       CASE WHEN r.ratio < 1.5 THEN NULL WHEN r.ratio < 3 THEN 'class_weight'
            WHEN r.ratio < 10 THEN 'SMOTE' ELSE 'SMOTE + undersampling' END AS strategy
FROM c, r
