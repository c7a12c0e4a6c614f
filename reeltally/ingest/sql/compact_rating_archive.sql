SELECT user_id, movie_id, rating, ts, load_date,
       CASE WHEN ts > 0 AND ts < 4294967296
            THEN date_trunc('month', DATE '1970-01-01' + (ts // 86400)::INTEGER)::DATE END AS month
FROM ratings
