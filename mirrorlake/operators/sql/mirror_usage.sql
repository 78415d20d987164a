-- Files, done-markers and bytes per mirror folder (text before the last '/').
SELECT folder,
       count(*) FILTER (WHERE NOT suffix(path, '.done')) AS files,
       count(*) FILTER (WHERE suffix(path, '.done')) AS markers,
       CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS bytes
FROM (
  SELECT path, size_bytes,
         CASE WHEN strpos(path, '/') > 0 THEN regexp_extract(path, '(?s)^(.*)/', 1) ELSE '' END AS folder
  FROM mirror_files
) AS t
GROUP BY folder
