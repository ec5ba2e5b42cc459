-- Current events within 10 seconds and 50 km of each other, chained into quakes.
WITH RECURSIVE newest AS (
  SELECT feature_id, properties.time AS time, properties.net AS net, geometry.coordinates[1] AS lon, geometry.coordinates[2] AS lat, properties.status AS status
  FROM quake_events
  QUALIFY row_number() OVER (PARTITION BY feature_id ORDER BY properties.updated DESC NULLS LAST, fetched_at DESC, properties.time DESC NULLS LAST,
    geometry.coordinates[1] DESC NULLS LAST, geometry.coordinates[2] DESC NULLS LAST) = 1),
placed AS (SELECT * FROM newest WHERE time IS NOT NULL AND status IS DISTINCT FROM 'deleted' AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90),
pairs AS (
  SELECT a.feature_id AS a, b.feature_id AS b FROM placed a JOIN placed b
    ON b.time BETWEEN a.time - 10000 AND a.time + 10000 AND a.feature_id <> b.feature_id
  WHERE 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 50),
reach AS (SELECT a AS id, a AS other FROM pairs UNION SELECT r.id, p.b FROM reach r JOIN pairs p ON p.a = r.other),
quakes AS (SELECT id AS feature_id, min(other) AS quake_id FROM reach GROUP BY id),
sizes AS (SELECT quake_id, count(*) AS events, count(DISTINCT net) AS networks FROM quakes JOIN placed USING (feature_id) GROUP BY quake_id)
SELECT feature_id, quake_id, events, networks FROM quakes JOIN sizes USING (quake_id)
