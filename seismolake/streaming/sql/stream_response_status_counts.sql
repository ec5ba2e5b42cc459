-- Answers per UTC day of request, entity and load outcome.
WITH r AS (
  SELECT request_id, entity, requested_at, status, row_limit,
         contains(coalesce(content_type, ''), 'application/json') AS is_json,
         coalesce(json_valid(body), false) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
           AND starts_with(ltrim(body, E' \t\n\r'), '{') AS is_obj,
         CASE WHEN json_type(CASE WHEN json_valid(body) THEN body END, '$.features') = 'ARRAY'
              THEN json_array_length(CASE WHEN json_valid(body) THEN body END, '$.features') ELSE 0 END AS n
  FROM feed_responses)
SELECT CAST(make_timestamp(epoch_us(requested_at)) AS DATE) AS day, entity,
       CASE WHEN status IS NULL OR status <> 200 OR NOT is_json OR NOT is_obj THEN 'failed'
            WHEN n = 0 THEN 'empty' WHEN n >= row_limit THEN 'failed' ELSE 'ok' END AS outcome,
       count(*) AS responses
FROM r GROUP BY ALL
