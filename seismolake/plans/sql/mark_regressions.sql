-- Offers that were null, zero or lower than the mark already held.
WITH m AS (SELECT DISTINCT entity, incremental_column, last_value, run_id, written_at FROM ingest_marks),
o AS (SELECT *, max(CASE WHEN last_value > 0 THEN last_value END) OVER (
                   PARTITION BY entity ORDER BY written_at, run_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS held
      FROM m)
SELECT entity, run_id, written_at, last_value AS offered, held,
       CASE WHEN last_value IS NULL THEN 'null' WHEN last_value = 0 THEN 'zero' ELSE 'lower' END AS kind
FROM o WHERE last_value IS NULL OR last_value = 0 OR last_value < held
