-- Per logged run: ok, failed entities, entity count, start, elapsed ms, rows loaded.
WITH r AS (SELECT DISTINCT run_id, entity, operation, status, rows_loaded, error, started_at, finished_at
           FROM load_runs),
f AS (SELECT *, status = 'failed' OR (status = 'empty' AND operation = 'full') AS failing FROM r)
SELECT run_id, count(*) FILTER (WHERE failing) = 0 AS ok,
       coalesce(list_sort(list_distinct(list(entity) FILTER (WHERE failing))), []) AS failed_entities,
       CAST(count(DISTINCT entity) AS INTEGER) AS entities, min(started_at) AS started_at,
       epoch_us(max(finished_at)) // 1000 - epoch_us(min(started_at)) // 1000 AS elapsed_ms,
       sum(rows_loaded) AS rows_loaded
FROM f GROUP BY run_id
