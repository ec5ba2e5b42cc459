-- Runs of a network's punctual earthquakes at most an hour apart, with two events or more.
WITH counted AS (
  SELECT properties.net AS net, properties.time AS time, properties.mag AS mag, feature_id FROM quake_events
  WHERE properties.net IS NOT NULL AND properties.time IS NOT NULL AND properties.mag >= 2.5 AND isfinite(properties.mag)
    AND epoch_ms(fetched_at) - properties.time <= 86400000),
opened AS (SELECT *, coalesce(time - lag(time) OVER (PARTITION BY net ORDER BY time) > 3600000, true) AS opens FROM counted),
runs AS (SELECT *, sum(opens::INT) OVER (PARTITION BY net ORDER BY time) AS run FROM opened)
SELECT net, min(time) AS start_time, max(time) AS end_time, count(DISTINCT feature_id) AS events, max(mag) AS max_mag
FROM runs GROUP BY net, run HAVING count(DISTINCT feature_id) > 1
