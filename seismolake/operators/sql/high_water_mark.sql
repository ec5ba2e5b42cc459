-- Per UTC landing date: the largest event time and the row count.
SELECT CAST(make_timestamp(epoch_us(fetched_at)) AS DATE) AS batch_date,
       max(properties.time) AS high_water_mark, count(*) AS rows
FROM quake_events
GROUP BY 1
