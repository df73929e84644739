-- One row per user of each server's latest usable listing.
WITH usable AS (
  SELECT * FROM user_lists u
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
    AND coalesce((SELECT bool_and(json_type(e) = 'OBJECT' AND json_type(e, '$.Name') = 'VARCHAR'
                                  AND json_type(e, '$.ServerId') = 'VARCHAR' AND json_type(e, '$.Id') = 'VARCHAR')
                  FROM (SELECT unnest(json_extract(u.body, '$[*]')) AS e)), true)),
latest AS (SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY server ORDER BY fetched_at DESC, body DESC) = 1)
SELECT server, CAST(i AS INTEGER) AS pos,
       json_extract_string(body, '$[' || i || '].Name') AS name,
       json_extract_string(body, '$[' || i || '].ServerId') AS server_id,
       json_extract_string(body, '$[' || i || '].Id') AS user_id,
       fetched_at
FROM latest, range(CAST(json_array_length(body) AS BIGINT)) t(i)
