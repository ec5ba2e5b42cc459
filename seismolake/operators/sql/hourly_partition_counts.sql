-- First-run slice: magnitude >= 2.5 in the 24 h up to 2026-02-15T12:30:00 UTC, per hour partition.
SELECT CAST(year(make_timestamp(t * 1000)) AS VARCHAR) AS partition_year,
       lpad(CAST(month(make_timestamp(t * 1000)) AS VARCHAR), 2, '0') AS partition_month,
       lpad(CAST(day(make_timestamp(t * 1000)) AS VARCHAR), 2, '0') AS partition_day,
       lpad(CAST(hour(make_timestamp(t * 1000)) AS VARCHAR), 2, '0') AS partition_hour,
       count(*) AS rows
FROM (SELECT properties.time AS t FROM quake_events
      WHERE properties.mag >= 2.5 AND properties.time BETWEEN 1771072200000 AND 1771158600000)
GROUP BY ALL
