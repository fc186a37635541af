-- Confusion counts of disputed against fraud over the full class grid.
WITH p AS (
  SELECT CAST(fraud AS VARCHAR) AS actual, CAST(disputed AS VARCHAR) AS predicted
  FROM card_payments WHERE fraud IS NOT NULL AND disputed IS NOT NULL
), k AS (
  SELECT actual AS c FROM p UNION SELECT predicted FROM p
)
SELECT a.c AS actual, b.c AS predicted, count(p.actual) AS count
FROM k a CROSS JOIN k b LEFT JOIN p ON p.actual = a.c AND p.predicted = b.c
GROUP BY 1, 2
