SELECT regexp_extract(line, '[^:]+') AS user_id, count(*) AS n_ratings
FROM rating_lines WHERE regexp_matches(line, '[^:]')
GROUP BY 1 HAVING count(*) > 50
