SELECT movie_id, row_number() OVER (ORDER BY movie_id::VARCHAR) AS position,
       row_number() OVER (ORDER BY movie_id::VARCHAR || 'M') AS position_suffixed
FROM (SELECT DISTINCT movie_id FROM movies WHERE movie_id IS NOT NULL)
