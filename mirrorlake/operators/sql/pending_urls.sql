-- Distinct (manifest, url) whose path has neither a file nor a marker.
WITH urls AS (
  SELECT manifest, regexp_replace(line, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS url
  FROM manifest_lines
  WHERE suffix(manifest, '.txt')
), held AS (
  SELECT DISTINCT CASE WHEN suffix(path, '.done') THEN left(path, length(path) - 5) ELSE path END AS path
  FROM mirror_files
)
SELECT DISTINCT u.manifest, u.url, replace(u.url, 'https://', '') AS path
FROM urls AS u
WHERE u.url <> '' AND NOT EXISTS (SELECT 1 FROM held AS h WHERE h.path = replace(u.url, 'https://', ''))
