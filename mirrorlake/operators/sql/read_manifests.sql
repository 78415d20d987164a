-- Manifest lines of '.txt' files, stripped of white space at both ends
-- (Python's notion of white space), blank ones dropped, repeats kept.
SELECT manifest, line_no, url
FROM (
  SELECT manifest, line_no, regexp_replace(line, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS url
  FROM manifest_lines
  WHERE suffix(manifest, '.txt')
) AS stripped
WHERE url <> ''
