-- Rows 21..40 of user 1000000's current profiles, newest first.
WITH d AS (SELECT DISTINCT * FROM profiles),
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, file_hash ORDER BY saved_at DESC, profile_id DESC) AS k
    FROM d) WHERE k = 1
), r AS (
  SELECT *, CAST(row_number() OVER (ORDER BY created_at DESC, profile_id DESC) AS INTEGER) AS rn
  FROM cur WHERE user_id = 1000000
)
SELECT rn, profile_id, file_name, file_format, num_rows, num_columns, created_at FROM r WHERE rn BETWEEN 21 AND 40
