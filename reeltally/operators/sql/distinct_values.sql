SELECT DISTINCT unnest(string_split(rtrim(genres, '|'), '|')) AS genre
FROM movies WHERE rtrim(genres, '|') <> ''
