-- Items each good delta scan keeps under the early stop against its cursor.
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
raw_items AS (
  SELECT scan_id, server, item_type, start_index, pos,
         coalesce(json_extract_string(item, '$.Id'), '') AS local_id,
         coalesce(json_extract_string(item, '$.Name'), '') AS name,
         coalesce(json_extract_string(item, '$.SeriesName'), '') AS series_name,
         coalesce(json_extract_string(item, '$.SeasonName'), '') AS season_name,
         CASE WHEN regexp_full_match(regexp_replace(json_extract_string(item, '$.ProviderIds.Imdb'), '[^\p{Nd}-]', '', 'g'), '-?[0-9]+') THEN nullif(TRY_CAST(regexp_replace(json_extract_string(item, '$.ProviderIds.Imdb'), '[^\p{Nd}-]', '', 'g') AS BIGINT), 0) END AS imdb_id,
         CASE WHEN regexp_full_match(regexp_replace(json_extract_string(item, '$.ProviderIds.Tmdb'), '[^\p{Nd}-]', '', 'g'), '-?[0-9]+') THEN nullif(TRY_CAST(regexp_replace(json_extract_string(item, '$.ProviderIds.Tmdb'), '[^\p{Nd}-]', '', 'g') AS BIGINT), 0) END AS tmdb_id,
         CASE WHEN regexp_full_match(regexp_replace(json_extract_string(item, '$.ProviderIds.Tvdb'), '[^\p{Nd}-]', '', 'g'), '-?[0-9]+') THEN nullif(TRY_CAST(regexp_replace(json_extract_string(item, '$.ProviderIds.Tvdb'), '[^\p{Nd}-]', '', 'g') AS BIGINT), 0) END AS tvdb_id,
         coalesce(CAST(json_extract(item, '$.RunTimeTicks') AS BIGINT), 0) AS runtime,
         CASE WHEN json_extract_string(item, '$.UserData.LastPlayedDate') IS NULL OR CAST(epoch(CAST(substr(json_extract_string(item, '$.UserData.LastPlayedDate'), 1, 19) || regexp_extract(json_extract_string(item, '$.UserData.LastPlayedDate'), '(Z|[+-][0-9]{2}:[0-9]{2})$', 1) AS TIMESTAMPTZ)) AS BIGINT) = -62135596800 THEN 0 ELSE CAST(epoch(CAST(substr(json_extract_string(item, '$.UserData.LastPlayedDate'), 1, 19) || regexp_extract(json_extract_string(item, '$.UserData.LastPlayedDate'), '(Z|[+-][0-9]{2}:[0-9]{2})$', 1) AS TIMESTAMPTZ)) AS BIGINT) END AS watched_date,
         coalesce(CAST(json_extract(item, '$.UserData.PlayedPercentage') AS DOUBLE), 0.0) AS watched_progress,
         coalesce(CAST(json_extract(item, '$.UserData.PlaybackPositionTicks') AS BIGINT), 0) AS watched_position_ticks,
         coalesce(CAST(json_extract(item, '$.UserData.IsFavorite') AS BOOLEAN), false) AS is_favorite,
         coalesce(CAST(epoch(CAST(substr(json_extract_string(item, '$.UserData.LastPlayedDate'), 1, 19) || regexp_extract(json_extract_string(item, '$.UserData.LastPlayedDate'), '(Z|[+-][0-9]{2}:[0-9]{2})$', 1) AS TIMESTAMPTZ)) AS BIGINT) * 1000000 + CAST(substr(rpad(coalesce(regexp_extract(json_extract_string(item, '$.UserData.LastPlayedDate'), '\.([0-9]{1,9})', 1), ''), 6, '0'), 1, 6) AS BIGINT), -62135596800000000) AS d_micros
  FROM good_items),
page_last AS (
  SELECT scan_id, start_index, d_micros AS last_micros FROM (
    SELECT scan_id, start_index, d_micros, row_number() OVER (PARTITION BY scan_id, start_index ORDER BY pos DESC) AS rn
    FROM raw_items) WHERE rn = 1),
good_scans AS (
  SELECT l.* FROM scan_log l
  WHERE l.ok AND l.scan_id IN (SELECT scan_id FROM checked)
    AND l.scan_id NOT IN (SELECT scan_id FROM checked WHERE reason IS NOT NULL)),
stops AS (
  SELECT s.scan_id, min(p.start_index) AS stop_index
  FROM good_scans s JOIN page_last p USING (scan_id)
  WHERE NOT s.is_full AND p.last_micros < s.since * 1000000 GROUP BY s.scan_id),
kept AS (
  SELECT r.*, s.is_full, s.account_id, s.started_at FROM raw_items r
  JOIN good_scans s USING (scan_id) LEFT JOIN stops t USING (scan_id)
  WHERE s.is_full OR t.stop_index IS NULL OR r.start_index < t.stop_index
     OR (r.start_index = t.stop_index AND r.d_micros > s.since * 1000000))
SELECT scan_id, server, item_type, start_index, pos, local_id,
       CASE WHEN d_micros = -62135596800000000 THEN NULL ELSE make_timestamptz(d_micros) END AS played_at
FROM kept WHERE NOT is_full
