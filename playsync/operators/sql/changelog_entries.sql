-- Audit rows of accepted playback-state writes.
WITH calls AS (SELECT DISTINCT ON (call_id) * FROM call_log)
SELECT call_id, account_id, cycle, server, item_type,
       regexp_extract(path, '^/Users/([^/]+)/Items/([^/]+)/UserData$', 2) AS local_id,
       CAST(floor(epoch("at")) AS BIGINT) AS date,
       CAST(floor(epoch(CAST(json_extract_string(body, '$.LastPlayedDate') AS TIMESTAMPTZ))) AS BIGINT) AS new_watched_date,
       CAST(json_extract(body, '$.PlayedPercentage') AS DOUBLE) AS new_watched_progress,
       CAST(json_extract(body, '$.PlaybackPositionTicks') AS BIGINT) AS new_watched_position_ticks,
       CAST(json_extract(body, '$.IsFavorite') AS BOOLEAN) AS new_is_favorite
FROM calls
WHERE kind = 'request' AND method = 'POST' AND regexp_matches(path, '^/Users/([^/]+)/Items/([^/]+)/UserData$')
  AND code BETWEEN 200 AND 299 AND error IS NULL
