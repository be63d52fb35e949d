-- Expected result of the best_project_workers job, stated independently of the Spark plan.
-- DuckDB SQL over the input tables, registered as views under their own names.
WITH logs AS (SELECT DISTINCT * FROM work_logs),
totals AS (
    SELECT l.project_id, e.name, sum(l.work_hours) AS total_hours, count(*) AS n
    FROM logs l JOIN employees e ON e.id = l.employee_id GROUP BY l.project_id, e.name)
SELECT project_id, name, CAST(total_hours AS BIGINT) AS total_hours FROM totals
QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY total_hours DESC NULLS FIRST, n DESC, name) <= 3
