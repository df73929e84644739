-- The user ID each configured server acts as, or why there is none.
WITH usable AS (
  SELECT * FROM user_lists u
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
    AND coalesce((SELECT bool_and(json_type(e) = 'OBJECT' AND json_type(e, '$.Name') = 'VARCHAR'
                                  AND json_type(e, '$.ServerId') = 'VARCHAR' AND json_type(e, '$.Id') = 'VARCHAR')
                  FROM (SELECT unnest(json_extract(u.body, '$[*]')) AS e)), true)),
latest AS (SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY server ORDER BY fetched_at DESC, body DESC) = 1),
users AS (
  SELECT server, i AS pos, json_extract_string(body, '$[' || i || '].Name') AS name,
         json_extract_string(body, '$[' || i || '].Id') AS user_id
  FROM latest, range(CAST(json_array_length(body) AS BIGINT)) t(i)),
matched AS (SELECT s.server, arg_min(u.user_id, u.pos) AS user_id
            FROM media_servers s JOIN users u ON u.server = s.server AND u.name = s.user_name GROUP BY s.server)
SELECT s.server, s.account_id, s.user_name, m.user_id,
       CASE WHEN m.user_id IS NOT NULL THEN NULL
            WHEN s.server IN (SELECT server FROM users) THEN 'user not found'
            ELSE 'no user list' END AS error
FROM media_servers s LEFT JOIN matched m USING (server)
