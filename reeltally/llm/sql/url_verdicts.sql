WITH parts AS (
  SELECT page_id,
         translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
  FROM pages
), sites(site, section, verdict) AS (
  VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
         ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), patterns(pattern) AS (
  VALUES ('^casino^'), ('^poker^'), ('^free^bets^'), ('^cheap^pills^'), ('^viagra^'), ('^adult^x^'),
         ('^porn^'), ('^xxx^'), ('^link^farm^'), ('^spam^farm^'), ('^ads^track'), ('^adserver^')
), matched AS (
  SELECT *,
         (SELECT max_by({'rule': site || section, 'verdict': verdict}, length(site || section))
          FROM sites WHERE ends_with('.' || host, '.' || site) AND starts_with(path, section)) AS winner,
         (SELECT max_by(pattern, (length(pattern), pattern)) FROM patterns
          WHERE contains('^' || regexp_replace(lower(host || path), '[^a-z0-9]', '^', 'g') || '^', pattern)
         ) AS unwanted
  FROM parts
)
SELECT page_id, host, path, winner.rule AS rule,
       coalesce(winner.verdict, if(unwanted IS NULL, 'allow', 'block')) AS verdict,
       if(winner IS NULL, unwanted, NULL) AS pattern
FROM matched
