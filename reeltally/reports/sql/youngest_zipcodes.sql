WITH youngest AS (
  SELECT t[5] AS zip, avg(t[3]::DOUBLE) AS avg_age
  FROM (SELECT regexp_extract_all(line, '[^:]+') AS t FROM user_lines)
  WHERE len(t) >= 5 AND regexp_full_match(t[3], '[+-]?[0-9]{1,18}([.][0-9]+)?')
    AND NOT contains(t[5], chr(9))
  GROUP BY 1 ORDER BY avg_age, zip LIMIT 105
)
SELECT *, row_number() OVER (ORDER BY avg_age DESC, zip) AS position FROM youngest
