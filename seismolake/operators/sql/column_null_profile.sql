-- Per flattened column: rows, nulls (NaN counted as null) and null fraction.
WITH e AS (
  SELECT *, CASE WHEN coalesce(json_valid(extra), false) AND json_type(CASE WHEN json_valid(extra) THEN extra END) = 'OBJECT'
                 THEN extra END AS x
  FROM quake_events),
flat AS (
  SELECT coalesce(json_extract_string(x, '$.id'), feature_id) AS id, geometry,
         properties.time AS time, properties.updated AS updated,
         CASE WHEN isnan(properties.mag) THEN NULL ELSE properties.mag END AS mag,
         properties.mag_type AS mag_type, properties.place AS place, properties.type AS type,
         properties.status AS status, properties.net AS net, properties.code AS code,
         properties.sources AS sources, properties.felt AS felt, properties.sig AS sig,
         properties.tsunami AS tsunami, properties.alert AS alert,
         TRY_CAST(json_extract_string(x, '$.k') AS DOUBLE) AS k, json_extract_string(x, '$.note') AS note
  FROM e),
wide AS (
  SELECT count(*) AS rows, count(*) - count(id) AS id, count(*) - count(geometry) AS geometry,
         count(*) - count(time) AS time, count(*) - count(updated) AS updated,
         count(*) - count(mag) AS mag, count(*) - count(mag_type) AS mag_type,
         count(*) - count(place) AS place, count(*) - count(type) AS type,
         count(*) - count(status) AS status, count(*) - count(net) AS net,
         count(*) - count(code) AS code, count(*) - count(sources) AS sources,
         count(*) - count(felt) AS felt, count(*) - count(sig) AS sig,
         count(*) - count(tsunami) AS tsunami, count(*) - count(alert) AS alert,
         count(*) - count(CASE WHEN isnan(k) THEN NULL ELSE k END) AS k, count(*) - count(note) AS note
  FROM flat)
SELECT column_name, rows, nulls, nulls / rows AS null_fraction
FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (rows)) INTO NAME column_name VALUE nulls)
