-- The cache after every planned write was made and read back.
WITH items AS (SELECT DISTINCT * FROM item_cache),
keyed AS (
  SELECT *,
    CASE WHEN item_type = 'Movie'
      THEN coalesce('imdb_' || imdb_id, 'tmdb_' || tmdb_id, 'name_' || name || '_' || runtime)
      ELSE coalesce('imdb_' || imdb_id, 'tmdb_' || tmdb_id, 'tvdb_' || tvdb_id,
                    'name_' || name || '_' || series_name || '_' || season_name || '_' || runtime)
    END AS match_key
  FROM items),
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
         FROM candidates WHERE rn = 1 AND watched_date > old_watched_date)
SELECT i.server, i.account_id, i.item_type, i.local_id, i.name, i.series_name, i.season_name,
       i.imdb_id, i.tmdb_id, i.tvdb_id, i.runtime,
       coalesce(p.watched_date, i.watched_date) AS watched_date,
       CASE WHEN p.local_id IS NULL THEN i.watched_progress ELSE p.watched_progress END AS watched_progress,
       CASE WHEN p.local_id IS NULL THEN i.watched_position_ticks ELSE p.watched_position_ticks END AS watched_position_ticks,
       CASE WHEN p.local_id IS NULL THEN i.is_favorite ELSE p.is_favorite END AS is_favorite,
       i.last_seen
FROM items i LEFT JOIN plan p USING (server, item_type, local_id)
