-- Hours between the first and last event hour holding no delivery.
WITH h AS (SELECT DISTINCT properties.time - properties.time % 3600000 AS hour_start
           FROM quake_events WHERE properties.time IS NOT NULL),
     span AS (SELECT min(hour_start) AS lo, max(hour_start) AS hi FROM h)
SELECT s.hour_start
FROM (SELECT unnest(generate_series(lo, hi, 3600000)) AS hour_start FROM span) s
WHERE s.hour_start NOT IN (SELECT hour_start FROM h)
