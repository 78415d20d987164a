-- What the mirror holds per archive path: a file, a done-marker, or both.
SELECT path, bool_or(NOT is_marker) AS has_file, bool_or(is_marker) AS has_marker
FROM (
  SELECT CASE WHEN suffix(path, '.done') THEN left(path, length(path) - 5) ELSE path END AS path,
         suffix(path, '.done') AS is_marker
  FROM mirror_files
) AS t
GROUP BY path
