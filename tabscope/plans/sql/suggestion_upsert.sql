-- Newest suggestion per profile with the number of suggestions.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY created_at DESC, suggestion_id DESC) AS rn,
         count(*) OVER (PARTITION BY profile_id) AS suggestion_count
  FROM suggestions
)
SELECT profile_id, suggestion_id, user_id, task_type, result, created_at, suggestion_count FROM r WHERE rn = 1
