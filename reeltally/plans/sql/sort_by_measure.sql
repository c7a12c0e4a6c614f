SELECT *, row_number() OVER (ORDER BY avg_age DESC, zip) AS position
FROM (SELECT zip, count(*) AS n_records, sum(age)::DOUBLE / count(*) AS avg_age
      FROM users WHERE zip IS NOT NULL AND age IS NOT NULL GROUP BY 1)
