-- Capped runs of 20,000 rows (plus ties of the last time), each resuming after the previous mark.
WITH RECURSIVE counts AS (
  SELECT properties.time AS time, count(*) AS n FROM quake_events
  WHERE properties.time IS NOT NULL GROUP BY 1),
tc AS (SELECT time, CAST(sum(n) OVER (ORDER BY time) AS BIGINT) AS c FROM counts),
runs AS (
  SELECT 0 AS seq, CAST(0 AS BIGINT) AS c0, CAST(NULL AS BIGINT) AS first_time,
         CAST(NULL AS BIGINT) AS last_time, CAST(0 AS BIGINT) AS rows
  UNION ALL
  SELECT r.seq + 1, x.c_end, x.first_time, x.last_time, x.c_end - r.c0
  FROM runs r, LATERAL (
    SELECT min(time) AS first_time,
           coalesce(min(c) FILTER (WHERE c >= r.c0 + 20000), max(c)) AS c_end,
           coalesce(min(time) FILTER (WHERE c >= r.c0 + 20000), max(time)) AS last_time
    FROM tc WHERE c > r.c0) x
  WHERE x.first_time IS NOT NULL)
SELECT CAST(seq AS INTEGER) AS seq, first_time, last_time, rows FROM runs WHERE seq > 0
