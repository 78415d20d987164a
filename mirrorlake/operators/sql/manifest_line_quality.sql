-- Per manifest file: lines, blank, padded, repeated and distinct URLs.
WITH s AS (
  SELECT manifest, line, regexp_replace(line, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS u
  FROM manifest_lines
)
SELECT manifest,
       count(*) AS lines,
       count(*) FILTER (WHERE u = '') AS blank,
       count(*) FILTER (WHERE u <> '' AND u <> line) AS padded,
       count(*) FILTER (WHERE u <> '') - count(DISTINCT u) FILTER (WHERE u <> '') AS repeats,
       count(DISTINCT u) FILTER (WHERE u <> '') AS urls
FROM s
GROUP BY manifest
