WITH arrivals AS (
  SELECT load_date,
         CASE WHEN ts > 0 AND ts < 4294967296
              THEN load_date - (DATE '1970-01-01' + (ts // 86400)::INTEGER) END AS delay,
         load_date > min(load_date) OVER (PARTITION BY user_id, movie_id, rating, ts) AS resent
  FROM ratings
)
SELECT load_date, count(*) AS n_rows, count(*) FILTER (delay IS NULL) AS n_no_time,
       count(*) FILTER (delay < 0) AS n_ahead, count(*) FILTER (delay >= 2) AS n_late,
       max(delay)::INTEGER AS max_delay, count(*) FILTER (resent) AS n_resent
FROM arrivals GROUP BY 1
