SELECT * FROM movies WHERE contains(genres, 'Action') OR contains(genres, 'Drama')
