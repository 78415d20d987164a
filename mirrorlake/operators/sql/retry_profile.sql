-- Attempts needed by pending downloads and the doubling back-off (1 s, 2 s,
-- 4 s after the first, second and third failed request) they would cost.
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
  SELECT p.url, CASE WHEN r.answers IS NULL OR len(r.answers) = 0 THEN NULL ELSE r.answers END AS ans
  FROM pending AS p LEFT JOIN fetch_responses AS r ON r.url = p.url
), tries AS (
  SELECT coalesce(ans[least(1, len(ans))].status, 404) AS s1,
         coalesce(ans[least(2, len(ans))].status, 404) AS s2,
         coalesce(ans[least(3, len(ans))].status, 404) AS s3
  FROM known
), outcomes AS (
  SELECT CAST(CASE WHEN s1 = 200 THEN 1 WHEN s2 = 200 THEN 2 ELSE 3 END AS INTEGER) AS attempts,
         (s1 = 200 OR s2 = 200 OR s3 = 200) AS ok
  FROM tries
)
SELECT attempts, ok, count(*) AS urls,
       CAST(sum(CASE WHEN ok THEN [0, 1, 3][attempts] ELSE 7 END) AS BIGINT) AS wait_seconds
FROM outcomes
GROUP BY attempts, ok
