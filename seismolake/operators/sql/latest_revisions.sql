-- Newest delivery per event: greatest updated (nulls last), then latest landing.
WITH ranked AS (
  SELECT feature_id, properties.time AS time, properties.updated AS updated, properties.mag AS mag,
         properties.status AS status, properties.net AS net,
         count(*) OVER (PARTITION BY feature_id) AS deliveries,
         row_number() OVER (PARTITION BY feature_id
                            ORDER BY properties.updated DESC NULLS LAST, fetched_at DESC,
                                     properties.time DESC, properties.mag DESC) AS rn
  FROM quake_events)
SELECT feature_id, time, updated, mag, status, net, deliveries, status = 'deleted' AS is_deleted
FROM ranked WHERE rn = 1
