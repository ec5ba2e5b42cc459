-- Hourly slices of each entity's next window, cut at every whole hour strictly inside it.
WITH cur AS (SELECT entity, max(last_value) FILTER (WHERE last_value > 0) AS last_value
             FROM ingest_marks GROUP BY entity),
w AS (SELECT entity,
             CASE WHEN last_value IS NULL THEN 1774960200000
                  ELSE last_value - last_value % 3600000 END AS lo,
             1775046600000 AS hi
      FROM cur),
b AS (SELECT entity,
             list_concat([lo],
                         CASE WHEN lo - lo % 3600000 + 3600000 <= (hi - 1) - (hi - 1) % 3600000
                              THEN generate_series(lo - lo % 3600000 + 3600000,
                                                   (hi - 1) - (hi - 1) % 3600000, 3600000)
                              ELSE [] END,
                         [hi]) AS bounds
      FROM w),
s AS (SELECT entity, bounds, unnest(range(len(bounds) - 1)) AS seq FROM b)
SELECT entity, CAST(seq AS INTEGER) AS seq,
       strftime(make_timestamp(bounds[seq + 1] * 1000), '%Y-%m-%dT%H:%M:%S') AS slice_start,
       strftime(make_timestamp(bounds[seq + 2] * 1000), '%Y-%m-%dT%H:%M:%S') AS slice_end,
       seq = len(bounds) - 2 AS last_slice
FROM s
