-- The 25 most recently played items of each server and type.
WITH items AS (SELECT DISTINCT * FROM item_cache),
ranked AS (SELECT server, item_type,
                  CAST(row_number() OVER (PARTITION BY server, item_type
                                          ORDER BY watched_date DESC, local_id) AS INTEGER) AS rank,
                  local_id, watched_date FROM items)
SELECT * FROM ranked WHERE rank <= 25
