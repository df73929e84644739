-- Stored cursor of every configured server and type, NULL when never synced.
SELECT s.server, s.account_id, t.item_type, c.last_sync
FROM media_servers s CROSS JOIN (VALUES ('Movie'), ('Episode')) t(item_type)
LEFT JOIN (SELECT DISTINCT server, item_type, last_sync FROM sync_cursors) c
  ON c.server = s.server AND c.item_type = t.item_type
