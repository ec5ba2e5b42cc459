-- Backfilled table: the latest delivery of every event with a time, keyed by its UTC hour.
WITH ranked AS (
  SELECT feature_id AS id, properties.time AS time, properties.mag AS mag, properties.net AS net,
         properties.status AS status,
         row_number() OVER (PARTITION BY feature_id ORDER BY properties.updated DESC NULLS LAST,
                            fetched_at DESC, properties.time DESC, properties.mag DESC,
                            properties.net DESC, properties.status DESC) AS rn
  FROM quake_events WHERE properties.time IS NOT NULL)
SELECT id, time, mag, net, status,
       CAST(year(make_timestamp(time * 1000)) AS VARCHAR) AS partition_year,
       lpad(CAST(month(make_timestamp(time * 1000)) AS VARCHAR), 2, '0') AS partition_month,
       lpad(CAST(day(make_timestamp(time * 1000)) AS VARCHAR), 2, '0') AS partition_day,
       lpad(CAST(hour(make_timestamp(time * 1000)) AS VARCHAR), 2, '0') AS partition_hour
FROM ranked WHERE rn = 1
