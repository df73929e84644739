-- Cumulative latency buckets with sum and count per (path, code) and per query.
WITH c AS (SELECT DISTINCT ON (call_id) * FROM call_log),
obs AS (SELECT kind, path, CASE WHEN kind = 'request' THEN code END AS code, seconds FROM c
        WHERE (kind = 'request' AND code IS NOT NULL) OR kind = 'query'),
b AS (SELECT unnest([0.75, 0.9, 0.95, 0.99, 'inf'::DOUBLE]) AS le)
SELECT kind, path, code, b.le, count(*) FILTER (WHERE seconds <= b.le) AS count,
       sum(seconds) AS sum_seconds, count(*) AS total
FROM obs CROSS JOIN b GROUP BY kind, path, code, b.le
