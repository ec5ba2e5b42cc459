-- Current mark per entity, the run that first set it, and how many offers raised it.
WITH m AS (SELECT DISTINCT entity, incremental_column, last_value, run_id, written_at FROM ingest_marks),
o AS (SELECT *, max(last_value) OVER (PARTITION BY entity ORDER BY written_at, run_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS held
      FROM m),
cur AS (SELECT entity, coalesce(max(last_value), 0) AS last_value,
               count(*) FILTER (WHERE last_value > greatest(coalesce(held, 0), 0)) AS updates
        FROM o GROUP BY entity)
SELECT c.entity, c.last_value,
       (SELECT arg_min(run_id, {'w': written_at, 'r': run_id}) FROM o
        WHERE o.entity = c.entity AND o.last_value = c.last_value AND c.last_value > 0) AS set_by_run,
       c.updates
FROM cur c
