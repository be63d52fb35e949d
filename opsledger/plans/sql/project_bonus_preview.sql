-- Expected result of the project_bonus_preview job, stated independently of the Spark plan.
-- DuckDB SQL over the input tables, registered as views under their own names.
WITH logs AS (SELECT DISTINCT * FROM work_logs),
stats AS (SELECT project_id, sum(work_hours) AS logged, count(DISTINCT employee_id) AS workers
          FROM logs GROUP BY project_id)
SELECT p.id AS project_id, CAST(s.logged AS BIGINT) AS logged_hours, CAST(coalesce(s.workers, 0) AS BIGINT) AS workers,
       CAST(CASE WHEN (3 * (p.estimated_time - s.logged)) // (4 * s.workers) > 0
                 THEN least((3 * (p.estimated_time - s.logged)) // (4 * s.workers), 16) END AS INTEGER) AS bonus
FROM projects p LEFT JOIN stats s ON s.project_id = p.id
