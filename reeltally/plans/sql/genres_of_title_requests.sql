WITH matches AS (
  SELECT request_id, rtrim(genres, '|') AS genres,
         count(*) OVER (PARTITION BY request_id) AS n_matches
  FROM title_requests JOIN movies ON contains(titles, title)
)
SELECT request_id, n_matches, string_agg(DISTINCT genre, ',' ORDER BY genre) AS genres
FROM (SELECT request_id, n_matches, unnest(string_split(genres, '|')) AS genre
      FROM matches WHERE genres <> '')
GROUP BY 1, 2
