-- Copies are linked by equal IDs; walking the links from every copy finds its title.
WITH RECURSIVE items AS (
    SELECT *, row_number() OVER () AS n
    FROM (SELECT DISTINCT account_id, item_type, server, local_id, name, series_name, season_name, runtime, imdb_id, tmdb_id,
                 CASE WHEN item_type = 'Episode' THEN tvdb_id END AS tvdb_id, watched_date
          FROM item_cache)
),
keyed AS (
    SELECT *, coalesce('imdb_' || imdb_id, 'tmdb_' || tmdb_id, 'tvdb_' || tvdb_id,
                       CASE WHEN item_type = 'Movie' THEN 'name_' || name || '_' || runtime
                            ELSE 'name_' || name || '_' || series_name || '_' || season_name || '_' || runtime END) AS match_key
    FROM items
),
ids AS (
    SELECT n, account_id, item_type, 'imdb' AS kind, imdb_id AS id FROM keyed WHERE imdb_id IS NOT NULL
    UNION ALL SELECT n, account_id, item_type, 'tmdb', tmdb_id FROM keyed WHERE tmdb_id IS NOT NULL
    UNION ALL SELECT n, account_id, item_type, 'tvdb', tvdb_id FROM keyed WHERE tvdb_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.n AS a, b.n AS b FROM ids a JOIN ids b USING (account_id, item_type, kind, id)
),
reached AS (
    SELECT n AS a, n AS b FROM keyed
    UNION
    SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a
),
titled AS (
    SELECT k.*, t.title FROM keyed k JOIN (SELECT a, min(b) AS title FROM reached GROUP BY a) t ON k.n = t.a
)
SELECT account_id, item_type, min(match_key) AS first_key, list_sort(list(DISTINCT match_key)) AS match_keys,
       count(*) AS copies, count(DISTINCT server) AS servers,
       count(*) FILTER (EXISTS (SELECT 1 FROM titled o WHERE o.title = t.title AND o.match_key <> t.match_key
                                AND o.server <> t.server AND o.watched_date > t.watched_date)) AS held_back
FROM titled t
GROUP BY account_id, item_type, title
HAVING count(DISTINCT match_key) > 1
