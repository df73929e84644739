-- Items whose last playback-state write failed, and how often since one was accepted.
WITH writes AS (
  SELECT DISTINCT ON (call_id) server, regexp_extract(path, '^/Users/([^/]+)/Items/([^/]+)/UserData$', 2) AS local_id, "at", call_id,
         coalesce(code BETWEEN 200 AND 299, false) AND error IS NULL AS ok, account_id, item_type, path, body
  FROM call_log
  WHERE kind = 'request' AND method = 'POST' AND server IS NOT NULL
    AND regexp_matches(path, '^/Users/([^/]+)/Items/([^/]+)/UserData$')),
since AS (
  SELECT *, count(*) FILTER (WHERE ok) OVER later AS accepted_after, row_number() OVER (PARTITION BY server, local_id ORDER BY "at" DESC, call_id DESC) AS back
  FROM writes
  WINDOW later AS (PARTITION BY server, local_id ORDER BY "at" DESC, call_id DESC ROWS UNBOUNDED PRECEDING))
SELECT server, local_id, count(*) AS attempts, any_value(account_id) FILTER (WHERE back = 1) AS account_id,
       any_value(item_type) FILTER (WHERE back = 1) AS item_type, any_value(call_id) FILTER (WHERE back = 1) AS call_id,
       any_value(path) FILTER (WHERE back = 1) AS path, any_value(body) FILTER (WHERE back = 1) AS body
FROM since WHERE accepted_after = 0
GROUP BY server, local_id
