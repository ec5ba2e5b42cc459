-- Each earthquake with the largest of the larger ones whose window in space and time holds it.
WITH newest AS (
  SELECT feature_id, properties.time AS time, properties.mag AS mag, lower(regexp_replace(properties.type, '^\s+|\s+$', '', 'g')) AS type,
         geometry.coordinates[1] AS lon, geometry.coordinates[2] AS lat, properties.status AS status
  FROM quake_events
  QUALIFY row_number() OVER (PARTITION BY feature_id ORDER BY properties.updated DESC NULLS LAST, fetched_at DESC, properties.time DESC NULLS LAST,
    geometry.coordinates[1] DESC NULLS LAST, geometry.coordinates[2] DESC NULLS LAST, geometry.coordinates[3] DESC NULLS LAST, properties.mag DESC NULLS LAST) = 1),
quakes AS (
  SELECT *, pow(10, 0.1238 * mag + 0.983) AS km, pow(10, CASE WHEN mag >= 6.5 THEN 0.032 * mag + 2.7389 ELSE 0.5409 * mag - 0.547 END) * 86400000 AS ms
  FROM newest WHERE time IS NOT NULL AND status IS DISTINCT FROM 'deleted' AND type = 'earthquake' AND mag >= 2.5 AND isfinite(mag)
    AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90),
parents AS (
  SELECT a.feature_id, first(p.feature_id ORDER BY p.mag DESC, p.time, p.feature_id) AS parent_id, first(p.time ORDER BY p.mag DESC, p.time, p.feature_id) AS parent_time
  FROM quakes a JOIN quakes p ON (p.mag > a.mag OR (p.mag = a.mag AND (p.time < a.time OR (p.time = a.time AND p.feature_id < a.feature_id))))
    AND abs(p.time - a.time) <= p.ms AND abs(p.lat - a.lat) <= p.km / 111
  WHERE 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(p.lat - a.lat) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - a.lon) / 2), 2)))) <= p.km
  GROUP BY a.feature_id),
followers AS (SELECT parent_id AS feature_id, count(*) AS followers FROM parents GROUP BY parent_id)
SELECT feature_id, parent_id, CASE WHEN parent_id IS NULL THEN 'mainshock' WHEN time < parent_time THEN 'foreshock' ELSE 'aftershock' END AS role,
       coalesce(followers, 0) AS followers
FROM quakes LEFT JOIN parents USING (feature_id) LEFT JOIN followers USING (feature_id)
