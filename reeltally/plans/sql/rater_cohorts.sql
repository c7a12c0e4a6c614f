WITH active AS (
  SELECT DISTINCT user_id,
         date_trunc('month', (DATE '1970-01-01' + (ts // 86400)::INTEGER))::DATE AS month
  FROM ratings WHERE user_id IS NOT NULL AND ts > 0 AND ts < 4294967296
), members AS (
  SELECT user_id, min(month) AS cohort, count(*) OVER (PARTITION BY min(month)) AS size
  FROM active GROUP BY 1
)
SELECT cohort, date_diff('month', cohort, month)::INTEGER AS months_since, count(*) AS n_users,
       count(*) / any_value(size) AS share
FROM active JOIN members USING (user_id) GROUP BY 1, 2
