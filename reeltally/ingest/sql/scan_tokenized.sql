SELECT line_no, t[1]::BIGINT AS user_id, t[2] AS gender, t[3]::INTEGER AS age,
       t[4]::INTEGER AS occupation, t[5] AS zip, t[1:5] <> f[1:5] AS differs
FROM (SELECT line_no, regexp_extract_all(line, '[^:]+') AS t, string_split(line, '::') AS f
      FROM user_lines)
WHERE len(t) >= 5 AND regexp_full_match(t[1], '[+-]?[0-9]{1,18}')
  AND regexp_full_match(t[3], '[+-]?[0-9]{1,9}') AND regexp_full_match(t[4], '[+-]?[0-9]{1,9}')
