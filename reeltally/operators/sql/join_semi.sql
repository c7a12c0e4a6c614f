SELECT * FROM ratings WHERE user_id IN (SELECT user_id FROM users WHERE gender = 'M')
