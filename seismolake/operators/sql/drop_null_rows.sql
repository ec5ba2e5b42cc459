-- Every delivery except those whose geometry, properties (all fields) and extra are all null.
SELECT * FROM quake_events
WHERE NOT (geometry IS NULL AND extra IS NULL
           AND coalesce(properties.time, properties.updated, properties.mag) IS NULL
           AND coalesce(properties.mag_type, properties.place, properties.type, properties.status,
                        properties.net, properties.code, properties.sources, properties.alert) IS NULL
           AND coalesce(properties.felt, properties.sig, properties.tsunami) IS NULL)
