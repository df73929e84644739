-- The 100 titles with the most cached copies.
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
groups AS (SELECT account_id, item_type, match_key, count(*) AS copies, count(DISTINCT server) AS servers
           FROM keyed GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY copies DESC, account_id, item_type, match_key) AS INTEGER) AS rank,
       account_id, item_type, match_key, copies, servers
FROM groups ORDER BY rank LIMIT 100
