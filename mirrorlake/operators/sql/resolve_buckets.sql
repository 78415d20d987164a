-- The bucket endpoint each prefix's browse page names: the lowest successful
-- attempt among 1-3 (fetched last on a tie), text between the first exact "var BUCKET_URL = '" and the next "';".
WITH pages AS (
  SELECT DISTINCT * FROM landing_pages
), answers AS (
  SELECT prefix, arg_min(html, {'attempt': attempt, 'recency': -epoch_us(fetched_at)}) FILTER (WHERE status = 200 AND attempt BETWEEN 1 AND 3) AS html,
         count(*) FILTER (WHERE status = 200 AND attempt BETWEEN 1 AND 3) AS n_ok
  FROM pages
  GROUP BY prefix
), cut AS (
  SELECT prefix, n_ok, html, strpos(html, 'var BUCKET_URL = ''') AS pos FROM answers
), rest AS (
  SELECT prefix, n_ok, pos, CASE WHEN pos > 0 THEN substr(html, pos + 18) END AS tail FROM cut
)
SELECT prefix,
       CASE WHEN n_ok > 0 AND pos > 0 AND strpos(tail, ''';') > 0 THEN substr(tail, 1, strpos(tail, ''';') - 1) END
         AS bucket_url,
       CASE WHEN n_ok = 0 THEN 'fetch_failed'
            WHEN pos = 0 OR strpos(tail, ''';') = 0 THEN 'no_bucket' END AS error
FROM rest
