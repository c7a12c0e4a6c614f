WITH likes AS (
  SELECT DISTINCT user_id, movie_id FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 4 AND 5
), neighbors AS (
  SELECT a.movie_id, b.movie_id AS other_id, count(*) AS link
  FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  GROUP BY 1, 2 HAVING count(*) >= 3
  QUALIFY row_number() OVER (PARTITION BY a.movie_id ORDER BY count(*) DESC, b.movie_id) <= 10
), scores AS (
  SELECT user_id, other_id AS movie_id, sum(link)::BIGINT AS score
  FROM likes JOIN neighbors USING (movie_id) GROUP BY 1, 2
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INTEGER AS position,
       movie_id, score
FROM scores ANTI JOIN ratings USING (user_id, movie_id) QUALIFY position <= 5
