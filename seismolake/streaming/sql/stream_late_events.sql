-- Deliveries landing more than 48 h after the end of their event hour.
SELECT feature_id, fetched_at, time, hour_start
FROM (SELECT feature_id, fetched_at, properties.time AS time,
             properties.time - properties.time % 3600000 AS hour_start
      FROM quake_events WHERE properties.time IS NOT NULL)
WHERE epoch_us(fetched_at) // 1000 > hour_start + 3600000 + 172800000
