-- Per account and title: servers, copies, played copies, latest date, agreement.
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
SELECT account_id, item_type, match_key, count(DISTINCT server) AS servers, count(*) AS copies,
       count(*) FILTER (WHERE watched_date > 0) AS played_copies,
       max(watched_date) AS latest_watched_date,
       coalesce(min(watched_date) FILTER (WHERE watched_date > 0)
                = max(watched_date) FILTER (WHERE watched_date > 0), true) AS agreed
FROM keyed GROUP BY ALL
