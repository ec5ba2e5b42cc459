-- Deliveries landing more than a day after the event, with the hour directory they rewrite.
SELECT feature_id, time, fetched_at, lag_ms,
       strftime(make_timestamp(time * 1000), '%Y/%m/%d/%H') AS event_hour
FROM (SELECT feature_id, properties.time AS time, fetched_at,
             epoch_us(fetched_at) // 1000 - properties.time AS lag_ms
      FROM quake_events WHERE properties.time IS NOT NULL)
WHERE lag_ms > 86400000
