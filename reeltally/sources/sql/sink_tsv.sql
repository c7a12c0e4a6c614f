SELECT concat(user_id, chr(9), count(*)) AS line FROM ratings GROUP BY user_id
