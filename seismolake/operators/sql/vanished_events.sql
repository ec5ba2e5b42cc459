-- Events whose last sighting is followed by a usable answer that should hold them.
WITH bodies AS (
  SELECT request_id, entity, requested_at, min_magnitude, row_limit, body, epoch_ms(CAST(window_start AS TIMESTAMP)) AS lo, epoch_ms(CAST(window_end AS TIMESTAMP)) AS hi
  FROM feed_responses
  WHERE status = 200 AND contains(coalesce(content_type, ''), 'application/json')
    AND coalesce(json_valid(body), false) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'),
usable AS (
  SELECT *, row_number() OVER (ORDER BY requested_at, request_id) AS nr FROM bodies
  WHERE coalesce(CASE WHEN json_type(body, '$.features') = 'ARRAY' THEN json_array_length(body, '$.features') END, 0) < row_limit),
f AS (
  SELECT request_id, entity, nr, unnest(json_extract(body, '$.features[*]')) AS f, generate_subscripts(json_extract(body, '$.features[*]'), 1) AS position
  FROM usable WHERE json_type(body, '$.features') = 'ARRAY'),
r AS (
  SELECT request_id, entity, nr, position, coalesce(json_extract_string(f, '$.properties.id'), json_extract_string(f, '$.id')) AS id,
         TRY_CAST(json_extract_string(f, '$.properties.time') AS BIGINT) AS time, TRY_CAST(json_extract_string(f, '$.properties.mag') AS DOUBLE) AS mag
  FROM f),
seen AS (
  SELECT * FROM r WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY nr DESC, position) = 1)
SELECT s.entity, s.id, any_value(s.time) AS time, any_value(s.mag) AS mag, any_value(s.request_id) AS last_seen, arg_min(u.request_id, u.nr) AS first_missed
FROM seen s JOIN usable u ON u.entity = s.entity AND u.nr > s.nr AND s.time BETWEEN u.lo AND u.hi AND s.mag >= u.min_magnitude
GROUP BY s.entity, s.id
