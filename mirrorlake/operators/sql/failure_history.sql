-- Earlier download failures per (manifest, url) and whether the archive is mirrored now.
WITH logs AS (
  SELECT left(log_file, length(log_file) - 7) AS manifest,
         regexp_replace(line, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS url
  FROM failure_logs
  WHERE suffix(log_file, '.txt.failed')
), held AS (
  SELECT DISTINCT CASE WHEN suffix(path, '.done') THEN left(path, length(path) - 5) ELSE path END AS path
  FROM mirror_files
)
SELECT manifest, url, count(*) AS logged,
       EXISTS (SELECT 1 FROM held WHERE held.path = replace(url, 'https://', '')) AS mirrored
FROM logs
WHERE url <> ''
GROUP BY manifest, url
