SELECT CASE WHEN regexp_full_match(f[1], '\s*[+-]?[0-9]+\s*') THEN try_cast(f[1] AS BIGINT) END
         AS movie_id,
       f[2] AS title, f[3] AS genres
FROM (SELECT string_split(line, '::') AS f FROM movie_lines WHERE line <> '')
