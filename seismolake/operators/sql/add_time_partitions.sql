-- UTC hour keys of every delivery with an event time.
SELECT feature_id, properties.time AS time,
       CAST(year(make_timestamp(properties.time * 1000)) AS VARCHAR) AS partition_year,
       lpad(CAST(month(make_timestamp(properties.time * 1000)) AS VARCHAR), 2, '0') AS partition_month,
       lpad(CAST(day(make_timestamp(properties.time * 1000)) AS VARCHAR), 2, '0') AS partition_day,
       lpad(CAST(hour(make_timestamp(properties.time * 1000)) AS VARCHAR), 2, '0') AS partition_hour
FROM quake_events
WHERE properties.time IS NOT NULL
