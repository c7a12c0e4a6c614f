SELECT line_no, generate_subscripts(tags, 1)::INTEGER AS position, movie_id, unnest(tags) AS genre
FROM (SELECT *, string_split(rtrim(genres, '|'), '|') AS tags
      FROM movies WHERE rtrim(genres, '|') <> '')
