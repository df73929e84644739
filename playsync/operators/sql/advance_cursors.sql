-- The cursor table after the logged cycles (now = 1796688000).
WITH calls AS (SELECT DISTINCT ON (call_id) * FROM call_log),
writes AS (
  SELECT account_id, cycle, server, item_type,
         coalesce(code BETWEEN 200 AND 299 AND error IS NULL, false) AS ok,
         CAST(floor(epoch(CAST(json_extract_string(body, '$.LastPlayedDate') AS TIMESTAMPTZ))) AS BIGINT) AS played
  FROM calls WHERE kind = 'request' AND method = 'POST' AND path LIKE '%/UserData'),
candidates AS (
  SELECT DISTINCT account_id, cycle, server, item_type FROM scan_log s
  WHERE NOT EXISTS (SELECT 1 FROM scan_log f WHERE f.account_id = s.account_id AND f.cycle = s.cycle
                    AND f.item_type = s.item_type AND NOT f.ok)),
per_target AS (
  SELECT account_id, cycle, server, item_type, count(*) AS n,
         count(*) FILTER (WHERE NOT ok) AS bad, min(played) AS earliest
  FROM writes GROUP BY ALL),
earned AS (
  SELECT c.account_id, c.cycle, c.server, c.item_type,
         CASE WHEN p.n IS NULL THEN 1796688000 WHEN p.bad = 0 THEN p.earliest - 1 END AS last_sync
  FROM candidates c LEFT JOIN per_target p USING (account_id, cycle, server, item_type)),
next_cursors AS (SELECT * FROM earned WHERE last_sync > 0),
best AS (SELECT server, item_type, arg_max(last_sync, cycle) AS last_sync FROM next_cursors GROUP BY ALL),
old AS (SELECT DISTINCT server, item_type, last_sync FROM sync_cursors)
SELECT coalesce(o.server, b.server) AS server, coalesce(o.item_type, b.item_type) AS item_type,
       coalesce(b.last_sync, o.last_sync) AS last_sync
FROM old o FULL OUTER JOIN best b ON o.server = b.server AND o.item_type = b.item_type
