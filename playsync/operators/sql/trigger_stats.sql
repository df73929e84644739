-- Triggers received, accepted and rejected per account and source.
WITH RECURSIVE triggers AS (
  SELECT DISTINCT ON (event_id) event_id, account_id, ts, source FROM webhook_requests
  WHERE method = 'POST' AND path = '/webhook'),
ordered AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY ts, event_id) AS i FROM triggers),
walk AS (
  SELECT account_id, i, event_id, ts, true AS accepted, ts AS last_acc FROM ordered WHERE i = 1
  UNION ALL
  SELECT o.account_id, o.i, o.event_id, o.ts, o.ts >= w.last_acc + INTERVAL 30 SECOND,
         CASE WHEN o.ts >= w.last_acc + INTERVAL 30 SECOND THEN o.ts ELSE w.last_acc END
  FROM walk w JOIN ordered o ON o.account_id = w.account_id AND o.i = w.i + 1)
SELECT t.account_id, t.source, count(*) AS received, count(*) FILTER (WHERE w.accepted) AS accepted,
       count(*) FILTER (WHERE NOT w.accepted) AS rejected
FROM triggers t JOIN walk w USING (event_id) GROUP BY ALL
