-- One alert per event, from its first delivery with a magnitude of at least 4.5 that is not deleted.
WITH s AS (
  SELECT feature_id, fetched_at, properties.time AS time, properties.mag AS mag
  FROM quake_events
  WHERE properties.mag >= 4.5 AND NOT isnan(properties.mag) AND properties.status IS DISTINCT FROM 'deleted'),
r AS (
  SELECT *, row_number() OVER (PARTITION BY feature_id
                               ORDER BY fetched_at, mag DESC, time DESC NULLS LAST) AS n
  FROM s)
SELECT feature_id, fetched_at AS alerted_at, time, mag, epoch_ms(fetched_at) - time AS delay_ms
FROM r WHERE n = 1
