-- Rows per network (null net its own group) and share of all rows.
SELECT properties.net AS net, count(*) AS rows,
       count(*) / (SELECT count(*) FROM quake_events) AS share
FROM quake_events
GROUP BY 1
