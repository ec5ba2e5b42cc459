-- Geometry as GeoJSON text, null geometry kept null.
SELECT feature_id, fetched_at,
       CASE WHEN geometry IS NULL THEN NULL ELSE CAST(to_json(geometry) AS VARCHAR) END AS geometry_text
FROM quake_events
