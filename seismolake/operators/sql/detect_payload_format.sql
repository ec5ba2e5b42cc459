-- Format of every stored answer: json, xml or unknown; null when nothing came back.
SELECT request_id, entity,
       CASE WHEN status IS NULL THEN NULL
            WHEN contains(coalesce(content_type, ''), 'application/json') THEN 'json'
            WHEN contains(coalesce(content_type, ''), 'xml')
                 OR regexp_matches(coalesce(body, ''), '^\s*<') THEN 'xml'
            ELSE 'unknown' END AS format
FROM (SELECT request_id, entity, status, content_type, body FROM feed_responses
      UNION ALL
      SELECT request_id, entity, status, content_type, body FROM lookup_responses)
