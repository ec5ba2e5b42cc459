-- Stretches of each entity's requested span that no loadable or empty answer covers: the span is
-- cut at every window bound, and pieces inside no covering window are joined where they touch.
WITH validation AS (
WITH r AS (
  SELECT request_id, entity, status, content_type, body, row_limit,
         contains(coalesce(content_type, ''), 'application/json') AS is_json,
         coalesce(json_valid(body), false) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
           AND starts_with(ltrim(body, E' \t\n\r'), '{') AS is_obj
  FROM feed_responses),
n AS (
  SELECT *, CASE WHEN status = 200 AND is_obj THEN
              CAST(CASE WHEN json_type(CASE WHEN json_valid(body) THEN body END, '$.features') = 'ARRAY'
                        THEN json_array_length(CASE WHEN json_valid(body) THEN body END, '$.features')
                        ELSE 0 END AS INTEGER) END AS features
  FROM r)
SELECT request_id, entity,
       CASE WHEN status IS NULL OR status <> 200 OR NOT is_json OR NOT is_obj THEN 'failed'
            WHEN features = 0 THEN 'empty'
            WHEN features >= row_limit THEN 'failed' ELSE 'ok' END AS outcome,
       CASE WHEN status IS NULL THEN 'no_response' WHEN status <> 200 THEN 'http_error'
            WHEN NOT is_json THEN 'not_json' WHEN NOT is_obj THEN 'malformed'
            WHEN features = 0 THEN 'no_features' WHEN features >= row_limit THEN 'capped' END AS reason,
       features
FROM n),
w AS (
  SELECT entity, outcome, CAST(epoch(CAST(window_start AS TIMESTAMP)) AS BIGINT) AS s,
         CAST(epoch(CAST(window_end AS TIMESTAMP)) AS BIGINT) AS e
  FROM validation JOIN feed_responses USING (request_id, entity)
  WHERE CAST(window_start AS TIMESTAMP) <= CAST(window_end AS TIMESTAMP)),
cuts AS (SELECT entity, s AS t FROM w UNION SELECT entity, e FROM w),
pieces AS (SELECT entity, t AS s, lead(t) OVER (PARTITION BY entity ORDER BY t) AS e FROM cuts),
bare AS (
  SELECT * FROM pieces p WHERE e IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM w WHERE w.entity = p.entity AND outcome <> 'failed' AND w.s <= p.s AND w.e >= p.e)),
marked AS (SELECT *, coalesce(s > lag(e) OVER (PARTITION BY entity ORDER BY s), true) AS opens FROM bare),
numbered AS (SELECT *, sum(CAST(opens AS INT)) OVER (PARTITION BY entity ORDER BY s) AS gap FROM marked),
gaps AS (SELECT entity, min(s) AS s, max(e) AS e FROM numbered GROUP BY entity, gap)
SELECT entity, strftime(make_timestamp(s * 1000000), '%Y-%m-%dT%H:%M:%S') AS gap_start,
       strftime(make_timestamp(e * 1000000), '%Y-%m-%dT%H:%M:%S') AS gap_end, e - s AS seconds,
       (SELECT count(*) FROM w WHERE w.entity = gaps.entity AND outcome = 'failed'
          AND least(w.e, gaps.e) - greatest(w.s, gaps.s) >= 1) AS failed_requests
FROM gaps
