-- Newest write per (user_id, file_hash) with the number of distinct writes.
WITH d AS (SELECT DISTINCT * FROM profiles),
r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, file_hash ORDER BY saved_at DESC, profile_id DESC) AS rn,
         count(*) OVER (PARTITION BY user_id, file_hash) AS write_count
  FROM d
)
SELECT user_id, file_hash, profile_id, file_name, file_format, num_rows, num_columns, result, preprocessing_ops,
       created_at, saved_at, write_count
FROM r WHERE rn = 1
