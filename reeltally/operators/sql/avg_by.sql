SELECT zip, avg(age) AS mean FROM users GROUP BY 1
