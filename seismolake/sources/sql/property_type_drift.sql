-- Per property key and JSON kind: answers with it, and whether the key shows several kinds.
WITH r AS (
  SELECT request_id, unnest(json_extract(body, '$.features[*]')) AS f
  FROM feed_responses
  WHERE status = 200 AND contains(coalesce(content_type, ''), 'application/json')
    AND coalesce(json_valid(body), false) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
    AND json_type(body, '$.features') = 'ARRAY'),
p AS (SELECT request_id, json_extract(f, '$.properties') AS props FROM r
      WHERE json_type(f, '$.properties') = 'OBJECT'),
k AS (SELECT request_id, property, json_type(props, '$."' || property || '"') AS t
      FROM (SELECT request_id, props, unnest(json_keys(props)) AS property FROM p)),
kinds AS (
  SELECT DISTINCT request_id, property,
         CASE t WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'fraction'
                WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
                WHEN 'ARRAY' THEN 'array' END AS kind
  FROM k WHERE t <> 'NULL'),
c AS (SELECT property, kind, count(*) AS responses FROM kinds GROUP BY 1, 2)
SELECT property, kind, responses, count(*) OVER (PARTITION BY property) > 1 AS drifting FROM c
