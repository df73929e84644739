-- Time from each scan's start to its last landed page, per server and type.
WITH latency AS (
  SELECT s.scan_id, s.server, s.item_type,
         max(epoch_us(p.fetched_at) - epoch_us(s.started_at)) / 1e6 AS seconds
  FROM scan_log s JOIN catalog_pages p USING (scan_id) GROUP BY ALL)
SELECT server, item_type, count(*) AS scans, avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM latency GROUP BY ALL
