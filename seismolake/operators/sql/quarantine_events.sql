-- First reason each delivery cannot be loaded.
SELECT feature_id, fetched_at, reason, reason IS NOT NULL AS quarantined
FROM (SELECT feature_id, fetched_at,
             CASE WHEN properties IS NULL THEN 'no_properties'
                  WHEN properties.time IS NULL THEN 'no_time'
                  WHEN extra IS NOT NULL AND NOT (coalesce(json_valid(extra), false)
                       AND json_type(CASE WHEN json_valid(extra) THEN extra END) = 'OBJECT') THEN 'bad_extra' END AS reason
      FROM quake_events)
