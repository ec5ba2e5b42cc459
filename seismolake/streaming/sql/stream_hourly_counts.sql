-- Deliveries per event hour, leaving out rows landing more than 48 h after their hour ends.
SELECT hour_start, count(*) AS rows
FROM (SELECT properties.time - properties.time % 3600000 AS hour_start,
             epoch_us(fetched_at) // 1000 AS landed
      FROM quake_events WHERE properties.time IS NOT NULL)
WHERE landed <= hour_start + 3600000 + 172800000
GROUP BY hour_start
