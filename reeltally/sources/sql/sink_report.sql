SELECT 1::BIGINT AS position, concat('Day', chr(9), 'Rows') AS line
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY load_date DESC), concat(load_date, chr(9), count(*))
FROM ratings GROUP BY load_date
