-- Every cycle of the week from 2026-11-30, numbered per account in time order.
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
accounts AS (SELECT DISTINCT account_id FROM media_servers WHERE enabled),
cycles AS (
  SELECT account_id, unnest(generate_series(1796083200, 1796687999, 300)) * 1000000 AS moment, false AS triggered FROM accounts
  UNION ALL
  SELECT account_id, epoch_us(ts), true FROM walk JOIN accounts USING (account_id)
  WHERE accepted AND epoch_us(ts) >= 1796083200000000 AND epoch_us(ts) < 1796688000000000),
numbered AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY moment) - 1 AS n FROM cycles)
SELECT account_id, make_timestamp(moment)::DATE AS day, count(*) FILTER (NOT triggered) AS timer_cycles,
       count(*) FILTER (triggered) AS triggered_cycles, count(*) FILTER (n % 72 = 0) AS full_cycles
FROM numbered GROUP BY ALL
