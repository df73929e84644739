-- Request totals, request errors by (error, path) and store errors by query.
WITH c AS (SELECT DISTINCT ON (call_id) * FROM call_log)
SELECT 'requests_total' AS metric, NULL::VARCHAR AS error, NULL::VARCHAR AS path, count(*) AS calls
FROM c WHERE kind = 'request' HAVING count(*) > 0
UNION ALL
SELECT 'request_errors', error, CASE WHEN error = 'invalid_url' THEN 'unknown' ELSE path END, count(*)
FROM c WHERE kind = 'request' AND error IS NOT NULL GROUP BY 2, 3
UNION ALL
SELECT 'query_errors', NULL, path, count(*) FROM c WHERE kind = 'query' AND error IS NOT NULL GROUP BY 3
