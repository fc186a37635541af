-- Current profiles of user 1000000 whose file name contains 'ka', any case.
WITH d AS (SELECT DISTINCT * FROM profiles),
r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, file_hash ORDER BY saved_at DESC, profile_id DESC) AS rn
  FROM d
)
SELECT profile_id, file_name, created_at FROM r
WHERE rn = 1 AND user_id = 1000000 AND contains(lower(file_name), 'ka')
