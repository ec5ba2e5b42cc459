-- Every version of every event with the period in which it was the current one.
WITH d AS (
  SELECT feature_id, fetched_at, properties.updated AS updated, properties.time AS time, properties.mag AS mag,
         properties.status AS status, properties.net AS net, properties.place AS place
  FROM quake_events WHERE properties.updated IS NOT NULL),
v AS (
  SELECT *, min(fetched_at) OVER (PARTITION BY feature_id, updated) AS first_seen_at,
         row_number() OVER (PARTITION BY feature_id, updated
           ORDER BY fetched_at DESC, time DESC NULLS LAST, mag DESC NULLS LAST, status DESC NULLS LAST,
                    net DESC NULLS LAST, place DESC NULLS LAST) AS pick
  FROM d)
SELECT feature_id, CAST(row_number() OVER w AS INTEGER) AS version, updated AS valid_from,
       lead(updated) OVER w AS valid_to, first_seen_at, time, mag, status, net, place
FROM v WHERE pick = 1
WINDOW w AS (PARTITION BY feature_id ORDER BY updated)
