-- Failed loads grouped by entity and error text.
WITH r AS (SELECT DISTINCT run_id, entity, operation, status, rows_loaded, error, started_at, finished_at
           FROM load_runs WHERE status = 'failed')
SELECT entity, error, count(DISTINCT run_id) AS failures, min(run_id) AS first_run_id,
       max(run_id) AS last_run_id, max(started_at) AS last_started_at
FROM r GROUP BY entity, error
