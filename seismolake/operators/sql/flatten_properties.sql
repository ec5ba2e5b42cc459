-- One column per property; extras k (double) and note promoted; a non-null extra id replaces the id.
WITH e AS (
  SELECT *, CASE WHEN coalesce(json_valid(extra), false) AND json_type(CASE WHEN json_valid(extra) THEN extra END) = 'OBJECT'
                 THEN extra END AS x
  FROM quake_events)
SELECT coalesce(json_extract_string(x, '$.id'), feature_id) AS id,
       CASE WHEN geometry IS NULL THEN NULL ELSE CAST(to_json(geometry) AS VARCHAR) END AS geometry,
       properties.time AS time, properties.updated AS updated, properties.mag AS mag,
       properties.mag_type AS mag_type, properties.place AS place, properties.type AS type,
       properties.status AS status, properties.net AS net, properties.code AS code,
       properties.sources AS sources, properties.felt AS felt, properties.sig AS sig,
       properties.tsunami AS tsunami, properties.alert AS alert,
       TRY_CAST(json_extract_string(x, '$.k') AS DOUBLE) AS k,
       json_extract_string(x, '$.note') AS note, fetched_at
FROM e
