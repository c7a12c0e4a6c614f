SELECT user_id, line_no, gender, age, occupation, zip,
       count(*) OVER (PARTITION BY user_id) AS n_records
FROM users WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1
