-- POST requests to /webhook as triggers with the caller address.
WITH r AS (SELECT DISTINCT ON (event_id) * FROM webhook_requests WHERE method = 'POST' AND path = '/webhook')
SELECT event_id, account_id, ts, source, CASE
    WHEN xff IS NOT NULL AND xff <> '' THEN trim(split_part(xff, ',', 1), ' ')
    WHEN real_ip IS NOT NULL AND real_ip <> '' THEN real_ip
    WHEN regexp_matches(remote, '^\[([^\[\]]*)\]:([^:\[\]]*)$') THEN regexp_extract(remote, '^\[([^\[\]]*)\]:([^:\[\]]*)$', 1)
    WHEN regexp_matches(remote, '^([^:\[\]]*):([^:\[\]]*)$') THEN regexp_extract(remote, '^([^:\[\]]*):([^:\[\]]*)$', 1)
    ELSE remote END AS metadata FROM r
