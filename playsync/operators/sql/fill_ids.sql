-- Missing provider IDs on which all copies that share another ID agree.
WITH items AS (
  SELECT DISTINCT server, item_type, local_id, account_id, name, series_name, season_name, runtime, imdb_id, tmdb_id, tvdb_id,
         CASE WHEN item_type = 'Episode' THEN tvdb_id END AS tv
  FROM item_cache),
combos AS (SELECT DISTINCT item_type, imdb_id, tmdb_id, tv FROM items),
filled AS (
  SELECT i.item_type, i.imdb_id, i.tmdb_id, i.tv,
    (SELECT CASE WHEN min(w.imdb_id) = max(w.imdb_id) THEN min(w.imdb_id) END FROM combos w
     WHERE w.item_type = i.item_type AND (w.tmdb_id = i.tmdb_id OR w.tv = i.tv)) AS new_imdb,
    (SELECT CASE WHEN min(w.tmdb_id) = max(w.tmdb_id) THEN min(w.tmdb_id) END FROM combos w
     WHERE w.item_type = i.item_type AND (w.imdb_id = i.imdb_id OR w.tv = i.tv)) AS new_tmdb,
    (SELECT CASE WHEN min(w.tv) = max(w.tv) THEN min(w.tv) END FROM combos w
     WHERE w.item_type = i.item_type AND (w.imdb_id = i.imdb_id OR w.tmdb_id = i.tmdb_id)) AS new_tv
  FROM combos i),
after AS (
  SELECT i.*, coalesce(i.imdb_id, new_imdb) AS a, coalesce(i.tmdb_id, new_tmdb) AS b,
         CASE WHEN i.item_type = 'Episode' THEN coalesce(i.tvdb_id, new_tv) ELSE i.tvdb_id END AS c
  FROM items i JOIN filled f ON i.item_type = f.item_type AND i.imdb_id IS NOT DISTINCT FROM f.imdb_id
    AND i.tmdb_id IS NOT DISTINCT FROM f.tmdb_id AND i.tv IS NOT DISTINCT FROM f.tv)
SELECT server, item_type, local_id, account_id, a AS imdb_id, b AS tmdb_id, c AS tvdb_id,
  coalesce('imdb_' || imdb_id, 'tmdb_' || tmdb_id, 'tvdb_' || tv, CASE WHEN item_type = 'Movie' THEN 'name_' || name || '_' || runtime
    ELSE 'name_' || name || '_' || series_name || '_' || season_name || '_' || runtime END) AS old_match_key,
  coalesce('imdb_' || a, 'tmdb_' || b, 'tvdb_' || CASE WHEN item_type = 'Episode' THEN c END) AS match_key
FROM after
WHERE a IS DISTINCT FROM imdb_id OR b IS DISTINCT FROM tmdb_id OR c IS DISTINCT FROM tvdb_id
