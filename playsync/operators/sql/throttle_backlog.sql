-- Rejected triggers per phase that an accepted one opens, summed up per account.
WITH RECURSIVE triggers AS (
  SELECT DISTINCT ON (event_id) event_id, account_id, ts, source FROM webhook_requests
  WHERE method = 'POST' AND path = '/webhook'),
ordered AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY ts, event_id) AS i FROM triggers),
walk AS (
  SELECT account_id, i, event_id, ts, true AS accepted, ts AS last_acc FROM ordered WHERE i = 1
  UNION ALL
  SELECT o.account_id, o.i, o.event_id, o.ts, o.ts >= w.last_acc + INTERVAL 30 SECOND,
         CASE WHEN o.ts >= w.last_acc + INTERVAL 30 SECOND THEN o.ts ELSE w.last_acc END
  FROM walk w JOIN ordered o ON o.account_id = w.account_id AND o.i = w.i + 1),
phases AS (
  SELECT account_id, last_acc, count(*) FILTER (NOT accepted) AS rejected,
         max(epoch_us(ts) - epoch_us(last_acc)) FILTER (NOT accepted) / 1e6 AS seconds
  FROM walk GROUP BY ALL)
SELECT account_id, count(*) AS phases, count(*) FILTER (rejected > 0) AS busy_phases, sum(rejected)::BIGINT AS rejected,
       max(rejected) AS most_rejected, max(seconds) AS last_rejected_seconds
FROM phases GROUP BY account_id
