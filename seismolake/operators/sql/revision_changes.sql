-- Events with at least two distinct updated values: first and last magnitude, last status.
WITH v AS (
  SELECT feature_id, properties.updated AS updated,
         arg_max_null(properties.mag, fetched_at) AS mag, arg_max_null(properties.status, fetched_at) AS status
  FROM quake_events
  WHERE properties IS NOT NULL AND properties.updated IS NOT NULL
  GROUP BY 1, 2)
SELECT feature_id, count(*) AS versions, arg_min_null(mag, updated) AS first_mag,
       arg_max_null(mag, updated) AS last_mag,
       arg_max_null(mag, updated) - arg_min_null(mag, updated) AS mag_change,
       arg_max_null(status, updated) AS last_status
FROM v GROUP BY 1 HAVING count(*) >= 2
