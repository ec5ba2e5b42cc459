-- Per table: successful loads, version, last run with its operation and status, last ok rows.
WITH r AS (SELECT DISTINCT run_id, entity, operation, status, rows_loaded, error, started_at, finished_at
           FROM load_runs),
s AS (SELECT *, CASE status WHEN 'failed' THEN 2 WHEN 'empty' THEN 1 ELSE 0 END AS sev FROM r)
SELECT entity, count(DISTINCT run_id) FILTER (WHERE status = 'ok') AS ok_loads,
       count(DISTINCT run_id) FILTER (WHERE status = 'ok') - 1 AS version,
       max(run_id) AS last_run_id,
       arg_max(operation, {'r': run_id, 's': sev, 'o': operation, 't': status}) AS last_operation,
       arg_max(status, {'r': run_id, 's': sev, 'o': operation, 't': status}) AS last_status,
       arg_max(rows_loaded, {'r': run_id, 'n': rows_loaded}) FILTER (WHERE status = 'ok') AS last_rows
FROM s GROUP BY entity
