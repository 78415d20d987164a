-- Manifest lines whose URL is not https, or whose mirror path leaves the root.
WITH urls AS (
  SELECT manifest, line_no, regexp_replace(line, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS url
  FROM manifest_lines
  WHERE suffix(manifest, '.txt')
), flagged AS (
  SELECT manifest, line_no, url, replace(url, 'https://', '') AS path,
         CASE WHEN NOT starts_with(url, 'https://') THEN 'not_https'
              WHEN replace(url, 'https://', '') = '' OR starts_with(replace(url, 'https://', ''), '/')
                   OR list_contains(string_split(replace(url, 'https://', ''), '/'), '..') THEN 'escapes_root'
         END AS reason
  FROM urls
  WHERE url <> ''
)
SELECT * FROM flagged WHERE reason IS NOT NULL
