-- Deliveries and distinct events per logged run, by the last run started before each landed.
WITH logged AS (
  SELECT run_id, min(started_at) AS started_at, CAST(sum(rows_loaded) AS BIGINT) AS logged_rows
  FROM (SELECT DISTINCT * FROM load_runs WHERE entity = 'events') GROUP BY run_id),
starts AS (SELECT started_at, max(run_id) AS run_id FROM logged GROUP BY started_at),
landed AS (
  SELECT s.run_id, count(*) AS deliveries, count(DISTINCT feature_id) AS events
  FROM quake_events e ASOF LEFT JOIN starts s ON e.fetched_at >= s.started_at GROUP BY s.run_id)
SELECT coalesce(l.run_id, d.run_id) AS run_id, started_at, coalesce(deliveries, 0) AS deliveries, coalesce(events, 0) AS events, logged_rows
FROM logged l FULL JOIN landed d ON l.run_id = d.run_id
