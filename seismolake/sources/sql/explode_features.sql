-- One row per feature of every JSON-object answer, with its list position.
WITH r AS (
  SELECT request_id, json_extract(body, '$.features[*]') AS fs
  FROM feed_responses
  WHERE status = 200 AND contains(coalesce(content_type, ''), 'application/json')
    AND coalesce(json_valid(body), false) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
    AND json_type(body, '$.features') = 'ARRAY'),
f AS (SELECT request_id, unnest(range(len(fs))) AS position, unnest(fs) AS f FROM r)
SELECT request_id, CAST(position AS INTEGER) AS position, json_extract_string(f, '$.id') AS id,
       CASE WHEN coalesce(json_type(f, '$.geometry'), 'NULL') = 'NULL' THEN NULL
            ELSE CAST(json_extract(f, '$.geometry') AS VARCHAR) END AS geometry,
       CASE WHEN coalesce(json_type(f, '$.properties'), 'NULL') = 'NULL' THEN NULL
            ELSE CAST(json_extract(f, '$.properties') AS VARCHAR) END AS properties
FROM f
