-- Reference SQL for plan_updates: a brute-force self-join of every cached row
-- with every played row of the same title on another server, keeping the best
-- donor (latest date, then lowest server, then lowest local_id) when it is
-- strictly newer.  Written for DuckDB over a view named item_cache.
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
   AND r.server <> l.server AND r.watched_date > 0)
SELECT account_id, server, item_type, local_id, match_key, source_server, source_local_id,
       old_watched_date, name, series_name, watched_date, watched_progress,
       watched_position_ticks, is_favorite
FROM candidates
WHERE rn = 1 AND watched_date > old_watched_date
