-- Run-1 rows a second-aligned resume would delete with the mark's hour and never re-fetch.
WITH run1 AS (
  SELECT feature_id, properties.time AS time FROM quake_events
  WHERE properties.mag >= 2.5 AND properties.time BETWEEN 1771072200000 AND 1771158600000),
m AS (SELECT max(time) AS mark FROM run1)
SELECT feature_id, time, mark FROM run1, m
WHERE time >= mark - mark % 3600000 AND time < mark - mark % 1000
