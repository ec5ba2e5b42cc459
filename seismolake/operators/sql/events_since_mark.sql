-- Deliveries newer than the largest positive mark of the events feed.
SELECT feature_id, properties.time AS time, properties.updated AS updated, fetched_at
FROM quake_events
WHERE properties.time > (SELECT coalesce(max(last_value) FILTER (WHERE last_value > 0), 0)
                         FROM ingest_marks WHERE entity = 'events')
