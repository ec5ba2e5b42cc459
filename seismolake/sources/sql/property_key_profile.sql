-- Per property key across all parsed features: features with it, non-null values, answers.
WITH r AS (
  SELECT request_id, unnest(json_extract(body, '$.features[*]')) AS f
  FROM feed_responses
  WHERE status = 200 AND contains(coalesce(content_type, ''), 'application/json')
    AND coalesce(json_valid(body), false) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
    AND json_type(body, '$.features') = 'ARRAY'),
p AS (SELECT request_id, json_extract(f, '$.properties') AS props FROM r
      WHERE json_type(f, '$.properties') = 'OBJECT'),
k AS (SELECT request_id, props, unnest(json_keys(props)) AS property FROM p)
SELECT property, count(*) AS features,
       count(*) FILTER (WHERE json_type(props, '$."' || property || '"') <> 'NULL') AS non_null,
       count(DISTINCT request_id) AS responses
FROM k GROUP BY property
