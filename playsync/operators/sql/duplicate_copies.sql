-- Titles a server holds under two or more local IDs.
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
  FROM items)
SELECT server, item_type, match_key, any_value(account_id) AS account_id, count(*) AS copies,
       list_sort(list(local_id)) AS local_ids, max(watched_date) AS newest_watched_date
FROM keyed GROUP BY server, item_type, match_key HAVING count(*) >= 2
