-- Feature rows of every ok answer (either feed), with hour keys; features without a time left out.
WITH ok AS (
  SELECT request_id, window_end, json_extract(body, '$.features[*]') AS fs
  FROM feed_responses
  WHERE status = 200 AND contains(coalesce(content_type, ''), 'application/json')
    AND coalesce(json_valid(body), false) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
    AND json_type(body, '$.features') = 'ARRAY'
    AND json_array_length(body, '$.features') > 0
    AND json_array_length(body, '$.features') < row_limit),
f AS (SELECT request_id, window_end, unnest(range(len(fs))) AS position, unnest(fs) AS f FROM ok),
r AS (
  SELECT request_id, CAST(position AS INTEGER) AS position,
         coalesce(json_extract_string(f, '$.properties.id'), json_extract_string(f, '$.id')) AS id,
         CASE WHEN coalesce(json_type(f, '$.geometry'), 'NULL') = 'NULL' THEN NULL
              ELSE CAST(json_extract(f, '$.geometry') AS VARCHAR) END AS geometry,
         TRY_CAST(json_extract_string(f, '$.properties.time') AS BIGINT) AS time,
         TRY_CAST(json_extract_string(f, '$.properties.mag') AS DOUBLE) AS mag,
         json_extract_string(f, '$.properties.net') AS net, window_end AS extracted_at
  FROM f)
SELECT request_id, position, id, geometry, time, mag, net,
       CAST(year(make_timestamp(time * 1000)) AS VARCHAR) AS partition_year,
       lpad(CAST(month(make_timestamp(time * 1000)) AS VARCHAR), 2, '0') AS partition_month,
       lpad(CAST(day(make_timestamp(time * 1000)) AS VARCHAR), 2, '0') AS partition_day,
       lpad(CAST(hour(make_timestamp(time * 1000)) AS VARCHAR), 2, '0') AS partition_hour,
       extracted_at
FROM r WHERE time IS NOT NULL
