-- Outcome of fetching every pending URL with at most three requests: the
-- k-th request gets the k-th recorded answer (the last one past the end);
-- unknown URLs answer 404.
WITH urls AS (
  SELECT regexp_replace(line, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS url
  FROM manifest_lines
  WHERE suffix(manifest, '.txt')
), held AS (
  SELECT DISTINCT CASE WHEN suffix(path, '.done') THEN left(path, length(path) - 5) ELSE path END AS path
  FROM mirror_files
), pending AS (
  SELECT DISTINCT url FROM urls
  WHERE url <> '' AND NOT EXISTS (SELECT 1 FROM held WHERE held.path = replace(urls.url, 'https://', ''))
), known AS (
  SELECT p.url, r.body,
         CASE WHEN r.answers IS NULL OR len(r.answers) = 0 THEN NULL ELSE r.answers END AS ans
  FROM pending AS p LEFT JOIN fetch_responses AS r ON r.url = p.url
), tries AS (
  SELECT url, body,
         coalesce(ans[least(1, len(ans))].status, 404) AS s1,
         coalesce(ans[least(2, len(ans))].status, 404) AS s2,
         coalesce(ans[least(3, len(ans))].status, 404) AS s3,
         ans[least(3, len(ans))].error AS e3
  FROM known
)
SELECT url,
       (s1 = 200 OR s2 = 200 OR s3 = 200) AS ok,
       CAST(CASE WHEN s1 = 200 THEN 1 WHEN s2 = 200 THEN 2 ELSE 3 END AS INTEGER) AS attempts,
       CAST(CASE WHEN s1 = 200 OR s2 = 200 THEN 200 ELSE s3 END AS INTEGER) AS status,
       CASE WHEN s1 = 200 OR s2 = 200 OR s3 = 200 THEN NULL ELSE e3 END AS error,
       CAST(CASE WHEN s1 = 200 OR s2 = 200 OR s3 = 200 THEN coalesce(octet_length(body), 0) END AS BIGINT) AS bytes
FROM tries
