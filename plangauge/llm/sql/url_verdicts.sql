-- Each page against every rule: the longest site rule decides, else the longest unwanted pattern.
WITH site_rules(rule_host, rule_path, verdict) AS (
    VALUES ('org', '/', 'allow'),
           ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'),
           ('com', '/de/', 'block')
),
unwanted(pattern) AS (
    VALUES ('^casino^'), ('^poker^'), ('^porn^'), ('^xxx^'), ('://*^adult^*.*/'), ('^viagra^'),
           ('^cheap-pills^'), ('://*^ads^*.*/'), ('^doubleclick^'), ('://*^spam^*.*/'),
           ('://*^malware^*.*/'), ('://*^phishing^*.*/'), ('/wp-login.php^'),
           ('/cart/*^checkout^'), ('^sessionid=')
),
parts AS (
    SELECT page_id,
           coalesce(url, '') AS url,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
matched AS (
    SELECT page_id, host, path,
           (SELECT rule_host || rule_path FROM site_rules
            WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
            ORDER BY length(rule_host || rule_path) DESC LIMIT 1) AS rule,
           (SELECT pattern FROM unwanted
            WHERE regexp_matches(
                replace(lower(url), '_', ' '),
                replace(replace(replace(pattern, '.', '\.'), '*', '.*'), '^', '\b'))
            ORDER BY length(pattern) DESC, pattern DESC LIMIT 1) AS wildcard
    FROM parts
)
SELECT page_id, host, path, rule,
       coalesce(verdict, CASE WHEN wildcard IS NULL THEN 'allow' ELSE 'block' END) AS verdict,
       wildcard
FROM matched
LEFT JOIN site_rules ON rule = rule_host || rule_path
