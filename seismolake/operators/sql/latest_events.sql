-- The 20,000 newest deliveries by event time.
SELECT CAST(row_number() OVER (ORDER BY time DESC, feature_id, updated DESC NULLS LAST, fetched_at DESC) AS INTEGER) AS rank,
       feature_id, time, updated, mag, fetched_at
FROM (SELECT feature_id, properties.time AS time, properties.updated AS updated,
             properties.mag AS mag, fetched_at
      FROM quake_events WHERE properties.time IS NOT NULL)
ORDER BY rank LIMIT 20000
