-- Prefixes whose browse page failed three times or names no bucket, with the attempts recorded.
WITH pages AS (
  SELECT DISTINCT * FROM landing_pages
), answers AS (
  SELECT prefix, arg_min(html, {'attempt': attempt, 'recency': -epoch_us(fetched_at)}) FILTER (WHERE status = 200 AND attempt BETWEEN 1 AND 3) AS html,
         count(*) FILTER (WHERE status = 200 AND attempt BETWEEN 1 AND 3) AS n_ok,
         count(DISTINCT attempt) AS attempts
  FROM pages
  GROUP BY prefix
), judged AS (
  SELECT prefix, CAST(attempts AS INTEGER) AS attempts,
         CASE WHEN n_ok = 0 THEN 'fetch_failed'
              WHEN strpos(html, 'var BUCKET_URL = ''') = 0
                   OR strpos(substr(html, strpos(html, 'var BUCKET_URL = ''') + 18), ''';') = 0 THEN 'no_bucket'
         END AS error
  FROM answers
)
SELECT prefix, error, attempts FROM judged WHERE error IS NOT NULL
