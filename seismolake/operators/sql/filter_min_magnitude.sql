-- Deliveries with magnitude at least 2.5.
SELECT feature_id, properties.time AS time, properties.mag AS mag, fetched_at
FROM quake_events
WHERE properties.mag >= 2.5
