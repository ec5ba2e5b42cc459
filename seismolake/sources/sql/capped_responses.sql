-- Parsed answers holding at least row_limit features, with their oldest event time.
WITH r AS (
  SELECT *, CASE WHEN json_type(body, '$.features') = 'ARRAY'
                 THEN json_array_length(body, '$.features') ELSE 0 END AS n
  FROM feed_responses
  WHERE status = 200
    AND coalesce(json_valid(body), false) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT')
SELECT request_id, entity, window_start, window_end, row_limit, CAST(n AS INTEGER) AS features,
       (SELECT min(TRY_CAST(json_extract_string(f, '$.properties.time') AS BIGINT))
        FROM (SELECT unnest(json_extract(body, '$.features[*]')) AS f)) AS oldest_time
FROM r WHERE n >= row_limit
