-- Deliveries occurring more than once, identical in every column.
SELECT feature_id, fetched_at, count(*) AS copies
FROM quake_events
GROUP BY feature_id, geometry, properties, extra, fetched_at
HAVING count(*) >= 2
