-- Titles whose newest copies on several servers keep different progress or favourite marks.
WITH items AS (SELECT DISTINCT * FROM item_cache),
keyed AS (
  SELECT *, CASE WHEN item_type = 'Movie'
      THEN coalesce('imdb_' || imdb_id, 'tmdb_' || tmdb_id, 'name_' || name || '_' || runtime)
      ELSE coalesce('imdb_' || imdb_id, 'tmdb_' || tmdb_id, 'tvdb_' || tvdb_id,
                    'name_' || name || '_' || series_name || '_' || season_name || '_' || runtime) END AS match_key
  FROM items),
newest AS (
  SELECT * FROM keyed
  QUALIFY watched_date = max(watched_date) OVER (PARTITION BY account_id, item_type, match_key))
SELECT account_id, item_type, match_key, max(watched_date) AS watched_date, count(*) AS copies, count(DISTINCT server) AS servers,
       list_sort(list(DISTINCT watched_progress)) AS progress_values, count(*) FILTER (WHERE is_favorite) AS favorites
FROM newest GROUP BY account_id, item_type, match_key
HAVING count(DISTINCT server) > 1 AND (count(DISTINCT watched_progress) > 1 OR count(DISTINCT is_favorite) > 1)
