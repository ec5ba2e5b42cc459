-- Next request window per entity at 2026-04-01T12:30:00.250 UTC with a 24 h lookback.
WITH cur AS (SELECT entity, max(last_value) FILTER (WHERE last_value > 0) AS last_value
             FROM ingest_marks GROUP BY entity)
SELECT entity, last_value,
       CASE WHEN last_value IS NULL THEN '2026-03-31T12:30:00'
            ELSE strftime(make_timestamp((last_value - last_value % 3600000) * 1000), '%Y-%m-%dT%H:%M:%S')
       END AS window_start,
       '2026-04-01T12:30:00' AS window_end
FROM cur
