-- Caller address of every distinct inbound request: X-Forwarded-For, X-Real-IP, then the socket host.
WITH r AS (SELECT DISTINCT ON (event_id) * FROM webhook_requests)
SELECT event_id, CASE
    WHEN xff IS NOT NULL AND xff <> '' THEN trim(split_part(xff, ',', 1), ' ')
    WHEN real_ip IS NOT NULL AND real_ip <> '' THEN real_ip
    WHEN regexp_matches(remote, '^\[([^\[\]]*)\]:([^:\[\]]*)$') THEN regexp_extract(remote, '^\[([^\[\]]*)\]:([^:\[\]]*)$', 1)
    WHEN regexp_matches(remote, '^([^:\[\]]*):([^:\[\]]*)$') THEN regexp_extract(remote, '^([^:\[\]]*):([^:\[\]]*)$', 1)
    ELSE remote END AS address FROM r
