SELECT * FROM users WHERE gender = 'M'
