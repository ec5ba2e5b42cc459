-- Per ok answer: features that were new events, new revisions, or repeats of an earlier sighting.
WITH ok AS (
  SELECT request_id, entity, requested_at, json_extract(body, '$.features[*]') AS fs
  FROM feed_responses
  WHERE status = 200 AND contains(coalesce(content_type, ''), 'application/json')
    AND coalesce(json_valid(body), false)
    AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
    AND json_type(body, '$.features') = 'ARRAY'
    AND json_array_length(body, '$.features') > 0
    AND json_array_length(body, '$.features') < row_limit),
f AS (SELECT request_id, entity, requested_at, unnest(range(len(fs))) AS position, unnest(fs) AS f FROM ok),
r AS (
  SELECT request_id, entity, requested_at, position,
         coalesce(json_extract_string(f, '$.properties.id'), json_extract_string(f, '$.id')) AS id,
         TRY_CAST(json_extract_string(f, '$.properties.updated') AS BIGINT) AS updated
  FROM f),
m AS (
  SELECT *,
         row_number() OVER (PARTITION BY entity, id ORDER BY requested_at, request_id, position) = 1 AS new_event,
         row_number() OVER (PARTITION BY entity, id, updated ORDER BY requested_at, request_id, position) = 1 AS new_rev
  FROM r)
SELECT request_id, entity, count(*) AS features,
       count(*) FILTER (WHERE new_event) AS new_events,
       count(*) FILTER (WHERE new_rev AND NOT new_event) AS new_revisions,
       count(*) FILTER (WHERE NOT new_rev AND NOT new_event) AS repeats
FROM m GROUP BY request_id, entity
