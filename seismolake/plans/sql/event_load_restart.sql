-- A restarted load ends with the same table as an uninterrupted one: every ok answer applied in order.
WITH ok AS (
  SELECT request_id, requested_at, window_end, json_extract(body, '$.features[*]') AS fs
  FROM feed_responses
  WHERE entity = 'events' AND status = 200
    AND contains(coalesce(content_type, ''), 'application/json')
    AND coalesce(json_valid(body), false) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
    AND json_type(body, '$.features') = 'ARRAY'
    AND json_array_length(body, '$.features') > 0
    AND json_array_length(body, '$.features') < row_limit),
f AS (SELECT request_id, requested_at, window_end, unnest(fs) AS f FROM ok),
r AS (
  SELECT request_id, requested_at,
         coalesce(json_extract_string(f, '$.properties.id'), json_extract_string(f, '$.id')) AS id,
         CASE WHEN coalesce(json_type(f, '$.geometry'), 'NULL') = 'NULL' THEN NULL
              ELSE CAST(json_extract(f, '$.geometry') AS VARCHAR) END AS geometry,
         TRY_CAST(json_extract_string(f, '$.properties.time') AS BIGINT) AS time,
         TRY_CAST(json_extract_string(f, '$.properties.updated') AS BIGINT) AS updated,
         TRY_CAST(json_extract_string(f, '$.properties.mag') AS DOUBLE) AS mag,
         json_extract_string(f, '$.properties.mag_type') AS mag_type,
         json_extract_string(f, '$.properties.place') AS place,
         json_extract_string(f, '$.properties.type') AS type,
         json_extract_string(f, '$.properties.status') AS status,
         json_extract_string(f, '$.properties.net') AS net,
         TRY_CAST(json_extract_string(f, '$.properties.k') AS DOUBLE) AS k,
         window_end AS extracted_at
  FROM f),
keyed AS (
  SELECT *, CAST(year(make_timestamp(time * 1000)) AS VARCHAR) AS partition_year,
         lpad(CAST(month(make_timestamp(time * 1000)) AS VARCHAR), 2, '0') AS partition_month,
         lpad(CAST(day(make_timestamp(time * 1000)) AS VARCHAR), 2, '0') AS partition_day,
         lpad(CAST(hour(make_timestamp(time * 1000)) AS VARCHAR), 2, '0') AS partition_hour
  FROM r WHERE time IS NOT NULL),
last_writer AS (
  SELECT partition_year, partition_month, partition_day, partition_hour,
         max({'at': requested_at, 'id': request_id}).id AS request_id
  FROM keyed GROUP BY 1, 2, 3, 4)
SELECT id, geometry, time, updated, mag, mag_type, place, type, status, net, k, extracted_at,
       partition_year, partition_month, partition_day, partition_hour
FROM keyed JOIN last_writer USING (partition_year, partition_month, partition_day, partition_hour, request_id)
