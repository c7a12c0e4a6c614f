WITH current_users AS (
  SELECT * FROM users WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1
), members AS (
  SELECT user_id, age, left(zip, unnest([0, 1, 3, 5])) AS prefix
  FROM current_users WHERE regexp_matches(zip, '^[0-9]{5}')
), people AS (
  SELECT prefix, count(*) AS n_users, avg(age) AS avg_age FROM members GROUP BY 1
), activity AS (
  SELECT prefix, count(rating) AS n_ratings, avg(rating) AS avg_rating
  FROM members LEFT JOIN ratings USING (user_id) GROUP BY 1
)
SELECT * FROM people JOIN activity USING (prefix)
