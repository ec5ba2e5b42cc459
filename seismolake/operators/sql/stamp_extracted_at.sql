-- Every delivery stamped with the extraction time 2026-04-10T06:15:42 (UTC, to the second).
SELECT feature_id, fetched_at, '2026-04-10T06:15:42' AS extracted_at
FROM quake_events
