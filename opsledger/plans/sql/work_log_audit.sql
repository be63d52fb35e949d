-- Expected result of the work_log_audit job, stated independently of the Spark plan.
-- DuckDB SQL over the input tables, registered as views under their own names.
WITH logs AS (SELECT DISTINCT * FROM work_logs)
SELECT id, CASE WHEN employee_id NOT IN (SELECT id FROM employees) THEN 'unknown employee'
                WHEN project_id NOT IN (SELECT id FROM projects) THEN 'unknown project'
                WHEN work_hours IS NULL THEN 'hours missing'
                WHEN work_hours < 1 OR work_hours > 24 THEN 'hours out of bounds' END AS reason
FROM logs
