-- Status pairs between consecutive versions (distinct updated) of each event.
WITH v AS (
  SELECT feature_id, properties.updated AS updated, arg_max_null(properties.status, fetched_at) AS status
  FROM quake_events
  WHERE properties IS NOT NULL AND properties.updated IS NOT NULL
  GROUP BY 1, 2),
p AS (
  SELECT lag(status) OVER (PARTITION BY feature_id ORDER BY updated) AS from_status,
         status AS to_status,
         row_number() OVER (PARTITION BY feature_id ORDER BY updated) AS n
  FROM v)
SELECT from_status, to_status, count(*) AS transitions FROM p WHERE n > 1 GROUP BY 1, 2
