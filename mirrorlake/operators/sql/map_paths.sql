-- Mirror path of every distinct manifest URL: every 'https://' removed.
WITH urls AS (
  SELECT regexp_replace(line, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS url
  FROM manifest_lines
  WHERE suffix(manifest, '.txt')
)
SELECT DISTINCT url, replace(url, 'https://', '') AS path
FROM urls
WHERE url <> ''
