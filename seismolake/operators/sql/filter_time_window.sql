-- Deliveries with an event time inside [2026-02-10T00:00:00, 2026-02-11T12:00:00] UTC.
SELECT feature_id, properties.time AS time, fetched_at
FROM quake_events
WHERE properties.time BETWEEN 1770681600000 AND 1770811200000
