-- Each delivery with a time in the one hourly slice that owns it.
SELECT feature_id, properties.time AS time,
       properties.time - (properties.time % 3600000) AS slice_start,
       properties.time % 3600000 = 0 AS on_boundary
FROM quake_events
WHERE properties.time IS NOT NULL
