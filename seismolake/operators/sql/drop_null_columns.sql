-- Per UTC landing date and flattened column (except id and fetched_at): kept unless all null or NaN.
WITH e AS (
  SELECT *, CASE WHEN coalesce(json_valid(extra), false) AND json_type(CASE WHEN json_valid(extra) THEN extra END) = 'OBJECT'
                 THEN extra END AS x
  FROM quake_events),
flat AS (
  SELECT CAST(make_timestamp(epoch_us(fetched_at)) AS DATE) AS batch_date, geometry,
         properties.time AS time, properties.updated AS updated,
         CASE WHEN isnan(properties.mag) THEN NULL ELSE properties.mag END AS mag,
         properties.mag_type AS mag_type, properties.place AS place, properties.type AS type,
         properties.status AS status, properties.net AS net, properties.code AS code,
         properties.sources AS sources, properties.felt AS felt, properties.sig AS sig,
         properties.tsunami AS tsunami, properties.alert AS alert,
         CASE WHEN isnan(TRY_CAST(json_extract_string(x, '$.k') AS DOUBLE)) THEN NULL
              ELSE TRY_CAST(json_extract_string(x, '$.k') AS DOUBLE) END AS k,
         json_extract_string(x, '$.note') AS note
  FROM e),
wide AS (
  SELECT batch_date, count(geometry) > 0 AS geometry, count(time) > 0 AS time,
         count(updated) > 0 AS updated, count(mag) > 0 AS mag, count(mag_type) > 0 AS mag_type,
         count(place) > 0 AS place, count(type) > 0 AS type, count(status) > 0 AS status,
         count(net) > 0 AS net, count(code) > 0 AS code, count(sources) > 0 AS sources,
         count(felt) > 0 AS felt, count(sig) > 0 AS sig, count(tsunami) > 0 AS tsunami,
         count(alert) > 0 AS alert, count(k) > 0 AS k, count(note) > 0 AS note
  FROM flat GROUP BY batch_date)
SELECT batch_date, column_name, kept
FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (batch_date)) INTO NAME column_name VALUE kept)
