-- Per configured server and type, the account titles it does not hold.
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
titles AS (SELECT DISTINCT account_id, item_type, match_key FROM keyed)
SELECT s.server, s.account_id, t.item_type, count(*) AS missing
FROM media_servers s JOIN titles t ON t.account_id = s.account_id
WHERE NOT EXISTS (SELECT 1 FROM keyed k WHERE k.server = s.server AND k.account_id = t.account_id
                  AND k.item_type = t.item_type AND k.match_key = t.match_key)
GROUP BY ALL
