-- Accuracy, precision, recall and F1 of disputed against fraud, positive class '1'.
WITH p AS (
  SELECT CAST(fraud AS VARCHAR) AS a, CAST(disputed AS VARCHAR) AS p
  FROM card_payments WHERE fraud IS NOT NULL AND disputed IS NOT NULL
), s AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE a = p) AS ok,
         count(*) FILTER (WHERE a = '1' AND p = '1') AS tp, count(*) FILTER (WHERE a = '0' AND p = '1') AS fp,
         count(*) FILTER (WHERE a = '1' AND p = '0') AS fn
  FROM p
), m AS (
  SELECT ok * 1.0 / n AS acc, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp * 1.0 / (tp + fp) END AS pr,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp * 1.0 / (tp + fn) END AS rc
  FROM s
)
SELECT round(acc, 4) AS accuracy, round(pr, 4) AS precision, round(rc, 4) AS recall,
       round(CASE WHEN pr + rc = 0 THEN 0.0 ELSE 2 * pr * rc / (pr + rc) END, 4) AS f1
FROM m
