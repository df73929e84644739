-- Writes whose latest attempt in a cycle failed.
WITH calls AS (SELECT DISTINCT ON (call_id) * FROM call_log),
writes AS (
  SELECT *, regexp_extract(path, '^/Users/([^/]+)/Items/([^/]+)/UserData$', 2) AS local_id FROM calls
  WHERE kind = 'request' AND method = 'POST' AND regexp_matches(path, '^/Users/([^/]+)/Items/([^/]+)/UserData$')),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY account_id, cycle, server, local_id) AS attempts,
         row_number() OVER (PARTITION BY account_id, cycle, server, local_id ORDER BY "at" DESC, call_id DESC) AS rn
  FROM writes)
SELECT account_id, cycle, server, item_type, local_id, attempts, code AS last_code, error AS last_error
FROM ranked
WHERE rn = 1 AND (code IS NULL OR code NOT BETWEEN 200 AND 299 OR error IS NOT NULL)
