-- Distinct listing jobs with their manifest name and the reason a job is rejected.
WITH pairs AS (
  SELECT DISTINCT pattern, symbol_glob FROM catalog_jobs
), named AS (
  SELECT pattern, symbol_glob, replace(pattern, '/', '_') || '$' || symbol_glob || '.txt' AS manifest
  FROM pairs
), judged AS (
  SELECT pattern, symbol_glob, manifest,
         CASE WHEN symbol_glob IS NULL OR symbol_glob = '' THEN 'no_glob'
              WHEN pattern IS NULL OR NOT suffix(pattern, '/')
                   OR NOT list_contains(string_split(pattern, '/'), 'SYMBOL') THEN 'no_placeholder'
              WHEN manifest IS NOT NULL AND count(*) OVER (PARTITION BY manifest) > 1 THEN 'name_collision'
         END AS reason
  FROM named
)
SELECT pattern, symbol_glob, manifest, reason IS NULL AS valid, reason FROM judged
