-- Plan rows minus types whose latest fetch failed for the account.
WITH pages AS (SELECT DISTINCT ON (scan_id, start_index) * FROM catalog_pages),
object_pages AS (
  SELECT * FROM pages
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND coalesce(json_type(body, '$.Items'), 'NULL') IN ('ARRAY', 'NULL')),
items AS (
  SELECT p.scan_id, p.start_index, CAST(t.pos AS INTEGER) AS pos,
         json_extract(p.body, '$.Items[' || t.pos || ']') AS item
  FROM object_pages p,
       range(CAST(coalesce(json_array_length(p.body, '$.Items'), 0) AS BIGINT)) t(pos)),
item_checks AS (
  SELECT scan_id, start_index,
    bool_or(NOT (
      json_type(item) = 'OBJECT'
      AND coalesce(json_type(item, '$.Name'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(item, '$.ServerId'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(item, '$.Id'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(item, '$.Type'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(item, '$.SeriesName'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(item, '$.SeriesId'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(item, '$.SeasonId'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(item, '$.SeasonName'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(item, '$.RunTimeTicks'), 'NULL') IN ('UBIGINT', 'BIGINT', 'NULL')
      AND coalesce(json_type(item, '$.UserData'), 'NULL') IN ('OBJECT', 'NULL')
      AND coalesce(json_type(item, '$.ProviderIds'), 'NULL') IN ('OBJECT', 'NULL')
      AND coalesce(json_type(item, '$.UserData.PlaybackPositionTicks'), 'NULL') IN ('UBIGINT', 'BIGINT', 'NULL')
      AND coalesce(json_type(item, '$.UserData.PlayCount'), 'NULL') IN ('UBIGINT', 'BIGINT', 'NULL')
      AND coalesce(json_type(item, '$.UserData.PlayedPercentage'), 'NULL') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL')
      AND coalesce(json_type(item, '$.UserData.IsFavorite'), 'NULL') IN ('BOOLEAN', 'NULL')
      AND coalesce(json_type(item, '$.UserData.Played'), 'NULL') IN ('BOOLEAN', 'NULL')
      AND coalesce(json_type(item, '$.UserData.LastPlayedDate'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(item, '$.UserData.Key'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(item, '$.UserData.ItemId'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(item, '$.ProviderIds.Imdb'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(item, '$.ProviderIds.Tmdb'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(item, '$.ProviderIds.Tvdb'), 'NULL') IN ('VARCHAR', 'NULL'))) AS malformed,
    bool_or(json_type(item, '$.UserData.LastPlayedDate') = 'VARCHAR' AND NOT coalesce(
      regexp_full_match(json_extract_string(item, '$.UserData.LastPlayedDate'),
                        '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
      AND TRY_CAST(substr(json_extract_string(item, '$.UserData.LastPlayedDate'), 1, 19)
                   || regexp_extract(json_extract_string(item, '$.UserData.LastPlayedDate'), '(Z|[+-][0-9]{2}:[0-9]{2})$', 1)
                   AS TIMESTAMPTZ) IS NOT NULL, false)) AS bad_date
  FROM items GROUP BY ALL),
checked AS (
  SELECT p.*,
    CASE WHEN p.status IS NULL THEN 'no_answer'
         WHEN p.status <> 200 THEN 'status'
         WHEN p.body IS NULL OR NOT json_valid(p.body) OR json_type(p.body) <> 'OBJECT'
           OR coalesce(json_type(p.body, '$.Items'), 'NULL') NOT IN ('ARRAY', 'NULL')
           OR coalesce(json_type(p.body, '$.TotalRecordCount'), 'NULL') NOT IN ('UBIGINT', 'BIGINT', 'NULL')
           OR coalesce(json_type(p.body, '$.StartIndex'), 'NULL') NOT IN ('UBIGINT', 'BIGINT', 'NULL')
           OR coalesce(c.malformed, false) THEN 'malformed'
         WHEN coalesce(c.bad_date, false) THEN 'bad_date' END AS reason
  FROM pages p LEFT JOIN item_checks c USING (scan_id, start_index)),
good_items AS (
  SELECT c.scan_id, c.server, c.item_type, c.start_index, i.pos, i.item,
         CAST(json_extract(c.body, '$.TotalRecordCount') AS BIGINT) AS total
  FROM checked c JOIN items i USING (scan_id, start_index) WHERE c.reason IS NULL),
cache_items AS (SELECT DISTINCT * FROM item_cache),
keyed AS (
  SELECT *,
    CASE WHEN item_type = 'Movie'
      THEN coalesce('imdb_' || imdb_id, 'tmdb_' || tmdb_id, 'name_' || name || '_' || runtime)
      ELSE coalesce('imdb_' || imdb_id, 'tmdb_' || tmdb_id, 'tvdb_' || tvdb_id,
                    'name_' || name || '_' || series_name || '_' || season_name || '_' || runtime)
    END AS match_key
  FROM cache_items),
candidates AS (
  SELECT l.account_id, l.server, l.item_type, l.local_id, l.match_key,
         r.server AS source_server, r.local_id AS source_local_id,
         l.watched_date AS old_watched_date, r.name, r.series_name, r.watched_date,
         r.watched_progress, r.watched_position_ticks, r.is_favorite,
         row_number() OVER (PARTITION BY l.server, l.item_type, l.local_id
                            ORDER BY r.watched_date DESC, r.server, r.local_id) AS rn
  FROM keyed l
  JOIN keyed r
    ON l.account_id = r.account_id AND l.item_type = r.item_type AND l.match_key = r.match_key
   AND r.server <> l.server AND r.watched_date > 0),
plan AS (SELECT account_id, server, item_type, local_id, match_key, source_server, source_local_id,
                old_watched_date, name, series_name, watched_date, watched_progress,
                watched_position_ticks, is_favorite
         FROM candidates WHERE rn = 1 AND watched_date > old_watched_date),
latest AS (SELECT * FROM scan_log QUALIFY cycle = max(cycle) OVER (PARTITION BY account_id)),
failed_types AS (
  SELECT DISTINCT account_id, item_type FROM latest
  WHERE NOT ok OR scan_id IN (SELECT scan_id FROM checked WHERE reason IS NOT NULL))
SELECT p.* FROM plan p
WHERE NOT EXISTS (SELECT 1 FROM failed_types f WHERE f.account_id = p.account_id AND f.item_type = p.item_type)
