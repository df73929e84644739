-- Donor rows tied at their title's latest date for target 'atlas-vault'.
WITH items AS (SELECT DISTINCT * FROM item_cache),
keyed AS (
  SELECT *,
    CASE WHEN item_type = 'Movie'
      THEN coalesce('imdb_' || imdb_id, 'tmdb_' || tmdb_id, 'name_' || name || '_' || runtime)
      ELSE coalesce('imdb_' || imdb_id, 'tmdb_' || tmdb_id, 'tvdb_' || tvdb_id,
                    'name_' || name || '_' || series_name || '_' || season_name || '_' || runtime)
    END AS match_key,
    CASE WHEN imdb_id IS NOT NULL THEN 'imdb' WHEN tmdb_id IS NOT NULL THEN 'tmdb'
         WHEN item_type <> 'Movie' AND tvdb_id IS NOT NULL THEN 'tvdb' ELSE 'name' END AS key_tier
  FROM items),
donors AS (SELECT * FROM keyed WHERE server <> 'atlas-vault' AND watched_date > 0
           AND account_id IN (SELECT account_id FROM keyed WHERE server = 'atlas-vault'))
SELECT server, item_type, local_id, match_key, watched_date, watched_progress,
       watched_position_ticks, is_favorite
FROM donors d
WHERE watched_date = (SELECT max(watched_date) FROM donors e
                      WHERE e.item_type = d.item_type AND e.match_key = d.match_key)
