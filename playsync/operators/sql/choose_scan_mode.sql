-- Full or delta scan per enabled server and type for the next cycle (full every 72nd).
WITH cur AS (
  SELECT s.server, s.account_id, t.item_type, c.last_sync,
         coalesce((SELECT max(cycle) + 1 FROM scan_log l WHERE l.account_id = s.account_id), 0) AS cycle
  FROM media_servers s CROSS JOIN (VALUES ('Movie'), ('Episode')) t(item_type)
  LEFT JOIN (SELECT DISTINCT server, item_type, last_sync FROM sync_cursors) c
    ON c.server = s.server AND c.item_type = t.item_type
  WHERE s.enabled)
SELECT server, account_id, item_type, cycle,
       (last_sync IS NULL OR cycle % 72 = 0) AS is_full,
       CASE WHEN last_sync IS NULL OR cycle % 72 = 0 THEN NULL ELSE last_sync END AS since,
       CAST(CASE WHEN last_sync IS NULL OR cycle % 72 = 0 THEN 500 ELSE 25 END AS INTEGER) AS page_size,
       NOT (last_sync IS NULL OR cycle % 72 = 0) AS newest_first
FROM cur
